"""Document scoring with a language model trained on the corpus itself."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import split_words
from tallyfold.llm.blocks import map_blocks, store_in_blocks, map_blocks_with_lookup
from tallyfold.llm.context_tree import context_tree_scores
from tallyfold.llm.corpus import text_or_empty
from tallyfold.llm.scratch import Scratch
from tallyfold.session import materialize

_SMOOTHING = 0.1


def score_documents(
    docs: DataFrame,
    is_train: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = 4,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score each ASCII-lowercased text with a model trained on the rows where `is_train` is true.

    Returns one row per input row, with its `id` and:

    - `score`: the log10 probability of the text's bytes and end-of-text marker, using context-tree
      weighting with contexts of up to `depth` bytes. `bits_per_byte` expresses it as a code length.
    - `base_score`: a unigram baseline, the log10 probability of the words and end-of-text marker
      with additive smoothing of 0.1. Of these `n_tokens` tokens, `n_known` occur in the training
      set, which has `train_tokens` tokens in total.

    A null text is treated as empty, so only its end-of-text marker is scored. With no training
    rows, every byte costs eight bits. Ids may be null or duplicated; duplicate rows each count in
    training and get the same result. Texts may be any length, other columns are ignored, and empty
    input returns no rows. `block_bytes` limits how much text a task holds in memory at a time and
    does not affect the result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        F.coalesce(is_train, F.lit(False)).alias("train"),
    )
    with Scratch(docs.sparkSession, "scoring") as scratch:
        stored = store_in_blocks(scratch, texts, block_bytes)
        blocks = stored.drop("id")
        word_scores = scratch.store(_compute_word_scores(scratch, blocks))
        byte_scores = scratch.store(context_tree_scores(scratch, blocks, depth))
        scored = (
            stored.select("row", "id").join(word_scores, "row").join(byte_scores, "row")
        )
        return materialize(scored.drop("row"))


def _compute_word_scores(scratch: Scratch, blocks: DataFrame) -> DataFrame:
    block_counts = scratch.store(
        map_blocks(blocks, _count_words, "word string, count bigint")
    )
    word_counts = (
        block_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = scratch.store(word_counts)
    eos_count = blocks.filter("train").count()
    vocab_size, total_words = word_counts.agg(F.count("*"), F.sum("count")).first()
    total_tokens = (total_words or 0) + eos_count
    smoothed_total = total_tokens + _SMOOTHING * (vocab_size + bool(eos_count) + 1)

    def score_block(block: pa.RecordBatch, lookup: pa.Table) -> pa.Table:
        words, row_indices = split_words(block["text"])
        lookup_indices = pc.index_in(words.dictionary, lookup["word"].combine_chunks())
        train_counts = lookup["count"].take(lookup_indices).fill_null(0).to_numpy()
        word_indices = words.indices.to_numpy()

        def sum_per_text(word_values: np.ndarray, eos_value: float) -> np.ndarray:
            return (
                np.bincount(row_indices, word_values[word_indices], len(block))
                + eos_value
            )

        return pa.table(
            {
                "row": block["row"],
                "n_tokens": np.bincount(row_indices, minlength=len(block)) + 1,
                "n_known": sum_per_text(train_counts > 0, eos_count > 0).astype(
                    np.int64
                ),
                "base_score": sum_per_text(
                    *(
                        np.log10((n + _SMOOTHING) / smoothed_total)
                        for n in (train_counts, eos_count)
                    )
                ),
            }
        )

    block_lookups = block_counts.select("block", "word").join(word_counts, "word")
    schema = "row bigint, n_tokens bigint, n_known bigint, base_score double"
    scored = map_blocks_with_lookup(blocks, block_lookups, score_block, schema)
    return scored.withColumn("train_tokens", F.lit(total_tokens).cast("bigint"))


def _count_words(block: pa.RecordBatch) -> dict[str, object]:
    """Return each distinct word in a block with its count in the block's training rows."""
    words, row_indices = split_words(block["text"])
    train_mask = block["train"].to_numpy(zero_copy_only=False)[row_indices]
    counts = np.bincount(
        words.indices.to_numpy()[train_mask], minlength=len(words.dictionary)
    )
    return {"word": words.dictionary, "count": counts}
