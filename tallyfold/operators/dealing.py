"""Round-robin repartitioning into a small number of large, evenly sized partitions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

_CHUNK_BYTES = 16 * 2**20


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition like `df.repartition(num_partitions)`, with much smaller shuffle reads per task.

    Each task distributes its rows round-robin, so its row counts per target partition differ by at
    most one. Data is shuffled as compressed columnar blocks instead of individual rows.
    """
    if num_partitions < 1:
        raise ValueError(
            f"the number of partitions must be positive, not {num_partitions}"
        )

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId()
        for chunk in _coalesce_batches(batches):
            offsets = range(min(num_partitions, len(chunk)))
            slices = (
                chunk.take(np.arange(offset, len(chunk), num_partitions))
                for offset in offsets
            )
            targets = pa.array(
                [(position + offset) % num_partitions for offset in offsets], pa.int32()
            )
            blocks = pa.array(map(_compressed, slices), pa.binary())
            yield pa.record_batch({"target": targets, "block": blocks})
            position += len(chunk)

    # Sort so that a retried task assigns rows to the same partitions regardless of input order.
    sort_cols = (
        (
            F.col(field.name)
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, VariantType)
            else F.col(field.name).cast("string")
        )
        for field in df.schema
    )
    return (
        df.sortWithinPartitions(*sort_cols)
        .mapInArrow(serialize_blocks, "target int, block binary")
        .repartitionById(num_partitions, "target")
        .mapInArrow(_deserialize_blocks, df.schema)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate batches until they reach `_CHUNK_BYTES`, since larger blocks compress better."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _compressed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    # Parquet is more compact, but its writer rejects a null struct with required fields.
    if any(map(pa.types.is_nested, rows.schema.types)):
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows)
    else:
        pq.write_table(rows, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            content = block.as_buffer()
            if content[:4] == b"PAR1":
                yield from pq.ParquetFile(content).iter_batches(use_threads=False)
            else:
                yield from pa.ipc.open_stream(content)
