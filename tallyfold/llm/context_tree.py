"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, conditioned on the preceding
bits of the byte, has a context tree: the last byte, the last two, and so on. Every node computes a
Krichevsky-Trofimov (KT) estimate from the training counts and mixes it with its children's,
weighted by the likelihood of those counts under each.

The model is a distributed table with one row per distinct context and byte. The trees are cut at
a depth of two bytes, and the subtrees are weighted on the executors. Only the depth-one nodes, at
most 65,280, are collected to weight the top levels.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    byte_lengths,
    join_as_bytes,
    lengths_to_offsets,
    run_length_encode,
    rebatch_texts_by_bytes,
)
from tallyfold.llm.blocks import map_blocks, map_blocks_with_lookup
from tallyfold.llm.scratch import Scratch
from tallyfold.session import shuffle_partitions

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY_BYTE = b"\xff"
_CUT_DEPTH = 2
# An n-gram (a context and its next byte) is packed into 64 bits with its row index in the batch.
_ROW_BITS = 16
_MAX_DEPTH = 5
_BATCH_BYTES = 2**20


class _Level(NamedTuple):
    """Nodes at one depth, sorted by key: a leading 1, the bit prefix, then the context bytes."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of `bits` at `nodes`, mixing the KT estimate with `child_prob`."""
        kt_estimate = (self.counts[nodes, bits] + 0.5) / (
            self.counts[nodes].sum(axis=1) + 1
        )
        return (
            self.own_share[nodes] * kt_estimate
            + (1 - self.own_share[nodes]) * child_prob
        )

    def parents(self) -> tuple["_Level", np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        keys, num_children = run_length_encode(self.keys >> 8)
        starts = lengths_to_offsets(num_children)[:-1]
        counts, log_split = (
            np.add.reduceat(x, starts) for x in (self.counts, self.log_weighted)
        )
        return _build_weighted_level(keys, counts, log_split), np.repeat(
            np.arange(len(keys)), num_children
        )


def context_tree_scores(scratch: Scratch, blocks: DataFrame, depth: int) -> DataFrame:
    """Fit on the `train` rows and return `row`, `score` and `bits_per_byte` for every `text`."""
    if not _CUT_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"the depth must be from {_CUT_DEPTH} to {_MAX_DEPTH} bytes")
    counts = map_blocks(
        blocks, lambda block: _count_ngrams(block, depth), "gram bigint, count bigint"
    )
    counts = scratch.store(counts)
    subtree_key = F.shiftright("gram", 8 * (depth - _CUT_DEPTH)) % 256**_CUT_DEPTH
    subtrees = (
        scratch.store(counts.groupBy("gram").agg(F.sum("count").alias("count")))
        .withColumn(
            "shard", F.pmod(F.xxhash64(subtree_key), shuffle_partitions(scratch.spark))
        )
        .groupBy("shard")
    )
    roots = subtrees.applyInArrow(
        lambda ngrams: _compute_subtree_roots(ngrams, depth),
        "key bigint, zeros double, ones double, split double",
    )
    depth_one = (
        roots.groupBy("key").sum("zeros", "ones", "split").toArrow().sort_by("key")
    )
    broadcast_nodes = scratch.spark.sparkContext.broadcast(
        [column.to_numpy() for column in depth_one]
    )
    model = subtrees.applyInArrow(
        lambda ngrams: _score_ngrams(ngrams, depth, *broadcast_nodes.value),
        "gram bigint, score double",
    )
    ngram_scores = counts.select("block", "gram").join(model, "gram")
    return map_blocks_with_lookup(
        blocks,
        ngram_scores,
        lambda block, lookup: _score_block(block, lookup, depth),
        "row bigint, score double, bits_per_byte double",
    )


def _extract_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of each batch of texts, along with the number of n-grams per text.

    Each n-gram packs the predicted byte in the highest position, then the context, newest first.
    """
    padding = _BOUNDARY_BYTE * depth
    for batch in rebatch_texts_by_bytes([pc.ascii_lower(texts)], _BATCH_BYTES):
        content = padding + join_as_bytes(batch, padding) + padding + bytes(8)
        lengths = byte_lengths(batch) + 1
        run_lengths = np.column_stack(
            [lengths, np.full_like(lengths, depth - 1)]
        ).ravel()
        is_valid = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        windows = np.ndarray(len(is_valid), "<i8", content, strides=(1,))
        yield (windows & (256 ** (depth + 1) - 1))[is_valid], lengths


def _count_ngrams(block: pa.RecordBatch, depth: int) -> dict[str, object]:
    """Return every distinct n-gram in a block with its count in the training rows."""
    ngrams, counts = [], []
    for weight, mask in ((1, block["train"]), (0, pc.invert(block["train"]))):
        for batch, _ in _extract_ngrams(block["text"].filter(mask), depth):
            distinct, occurrences = run_length_encode(np.sort(batch))
            ngrams.append(distinct)
            counts.append(occurrences * weight)
    distinct, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
    return {
        "gram": distinct,
        "count": np.bincount(inverse, np.concatenate(counts)).astype(int),
    }


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse].reshape(values.shape)


def _build_weighted_level(
    keys: np.ndarray, counts: np.ndarray, log_split: np.ndarray | None
) -> _Level:
    """Build a level weighting KT and child estimates equally, or leaves if `log_split` is None."""
    log_kt = _log_gamma(counts + 0.5).sum(axis=1) - _log_gamma(counts.sum(axis=1) + 1)
    log_kt -= math.log(math.pi)
    if log_split is None:
        return _Level(keys, counts, log_kt, np.ones(len(keys)))
    log_total = np.logaddexp(log_kt, log_split)
    return _Level(keys, counts, log_total - math.log(2), np.exp(log_kt - log_total))


def _propagate_to_cut_depth(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """Per bit position, yield the cut-depth level and each n-gram's node, bit and probability."""
    symbols, contexts = np.divmod(ngrams["gram"].to_numpy(), 256**depth)
    occurrences = ngrams["count"].to_numpy()
    for shift in range(8):
        prefixes, bits = np.divmod((symbols + 256) >> shift, 2)
        keys, nodes = np.unique(prefixes * 256**depth + contexts, return_inverse=True)
        counts = np.bincount(2 * nodes + bits, occurrences, 2 * len(keys)).reshape(
            -1, 2
        )
        level = _build_weighted_level(keys, counts, None)
        prob = level.mix(nodes, bits, 0.0)
        for _ in range(depth - _CUT_DEPTH):
            level, parent_indices = level.parents()
            nodes = parent_indices[nodes]
            prob = level.mix(nodes, bits, prob)
        yield level, nodes, bits, prob


def _compute_subtree_roots(ngrams: pa.Table, depth: int) -> pa.Table:
    """Return the counts and log probability each cut-depth node contributes to its parent."""
    return pa.concat_tables(
        pa.table(
            [level.keys >> 8, *level.counts.T, level.log_weighted],
            ["key", "zeros", "ones", "split"],
        )
        for level, *_ in _propagate_to_cut_depth(ngrams, depth)
    )


def _score_ngrams(
    ngrams: pa.Table,
    depth: int,
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_split: np.ndarray,
) -> pa.Table:
    """Compute log10 P(byte | context) for each n-gram, given the depth-one nodes."""
    depth_one = _build_weighted_level(keys, np.column_stack([zeros, ones]), log_split)
    roots, root_indices = depth_one.parents()
    score = np.zeros(len(ngrams))
    for level, nodes, bits, prob in _propagate_to_cut_depth(ngrams, depth):
        nodes = np.searchsorted(depth_one.keys, level.keys >> 8)[nodes]
        score += np.log10(
            roots.mix(root_indices[nodes], bits, depth_one.mix(nodes, bits, prob))
        )
    return pa.table({"gram": ngrams["gram"], "score": score})


def _score_block(block: pa.RecordBatch, lookup: pa.Table, depth: int) -> pa.Table:
    lookup = lookup.sort_by("gram")
    ngrams = lookup["gram"].to_numpy().view(np.uint64)
    ngram_scores = lookup["score"].to_numpy()
    batch_scores = []
    for batch, lengths in _extract_ngrams(block["text"], depth):
        # Sort so that each distinct n-gram is looked up once and the table is read in order.
        row_indices = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
        packed_keys = np.sort(batch.view(np.uint64) << _ROW_BITS | row_indices)
        distinct, occurrences = run_length_encode(packed_keys >> _ROW_BITS)
        symbol_scores = np.repeat(
            ngram_scores[np.searchsorted(ngrams, distinct)], occurrences
        )
        batch_scores.append(np.bincount(packed_keys.astype(np.uint16), symbol_scores))
    score = np.concatenate(batch_scores)
    bits_per_byte = -score * math.log2(10) / (byte_lengths(block["text"]) + 1)
    return pa.table(
        {"row": block["row"], "score": score, "bits_per_byte": bits_per_byte}
    )
