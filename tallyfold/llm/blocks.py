"""Join corpus-wide statistics to documents without broadcasting them or shuffling every token.

Documents are stored in size-bounded blocks. Each block emits one lookup key per distinct token,
and the lookup results are cogrouped with the block. Regardless of its frequency, a token appears
only once per block in any shuffle, and no task holds more than one block and its lookup results.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.llm.arrays import lengths_to_offsets, run_length_encode, rebatch_by_bytes
from tallyfold.llm.scratch import Scratch


def store_in_blocks(scratch: Scratch, docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize `docs` with a unique `row` ID and a `block` ID.

    Each block contains about `block_bytes` bytes of `text`.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_bytes(batches, block_bytes), first_block_id
        ):
            yield batch.append_column("block", pa.array(np.full(len(batch), block_id)))

    schema = docs.withColumn("block", F.lit(None).cast("bigint")).schema
    return scratch.store_numbered(docs.mapInArrow(assign_block_ids, schema), "row")


def map_blocks(
    blocks_df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, object]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and append the `block` column to its output, without a shuffle.

    A block that spans two input splits is processed in two separate calls.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, parts in groupby(
            _parts(batches), lambda part: part["block"][0].as_py()
        ):
            result = pa.record_batch(func(pa.concat_batches(list(parts))))
            yield result.append_column(
                "block", pa.array(np.full(len(result), block_id))
            )

    return blocks_df.mapInArrow(process_partition, f"{schema}, block bigint")


def map_blocks_with_lookup(
    blocks_df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block with its matching rows in `lookup_df` and apply `func` to the pair."""

    def process_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return func(pa.concat_batches(block.to_batches()), lookup_rows)

    grouped_lookup = lookup_df.withColumnRenamed("block", "asker").groupBy("asker")
    return (
        blocks_df.groupBy("block")
        .cogroup(grouped_lookup)
        .applyInArrow(process_block, schema)
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, lengths = run_length_encode(batch["block"].to_numpy())
        yield from map(batch.slice, lengths_to_offsets(lengths), lengths)
