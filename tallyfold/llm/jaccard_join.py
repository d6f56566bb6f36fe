"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

Shingles (the tokens of the join) are sorted by ascending corpus frequency and divided into
frequency classes. Each set is indexed by single tokens from the rarest class, pairs from the next
and triples from the one after. Its prefix is extended until no similar set can be missed
(Wang et al., "Local Similarity Search for Unstructured Text", 2016). Candidate pairs are verified
against the full sets. Shingles are compared as 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_length_encode,
    split_words,
)
from tallyfold.llm.blocks import map_blocks, store_in_blocks, map_blocks_with_lookup
from tallyfold.llm.corpus import document_key, pack_row, text_or_empty, unpack_row
from tallyfold.llm.linking import (
    generate_candidate_pairs,
    link_buckets,
    with_both_nodes,
)
from tallyfold.llm.scratch import Scratch
from tallyfold.operators.skew import join_lookup_tables
from tallyfold.session import materialize, shuffle_partitions

_BLOCK_BYTES = 8 * 2**20
_ODD_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_INDEX_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "size": pa.int64(),
        "set_digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "bucket": pa.list_(pa.int64()),
        "max_partner": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Similarity criteria for matching two documents as near duplicates.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set
    contains its distinct n-grams of `words` words, or a single shingle of all its words if it has
    fewer. Null, empty or blank text has an empty set and never matches.

    Shingles whose document frequency exceeds the first of `class_limits` are indexed in pairs,
    those above the second in triples, and so on. The limits affect performance, not results.
    """

    threshold: float = 0.75
    words: int = 5
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def holds(self, a: Column, b: Column) -> Column:
        numerator, denominator = self.ratio.as_integer_ratio()
        return (
            _intersection_size(a, b) * (numerator + denominator)
            >= (a["size"] + b["size"]) * numerator
        )


def similarity_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns one row per input row with `id`, `n_shingles`, `component_id` and `component_size`.

    `component_id` is the smallest id in the component. Rows with null ids are matched normally,
    but `component_id` is null only if every id in the component is null. Duplicate rows get the
    same result, and rows that share an id are each matched on their own text. Texts may be of any
    length, other columns are ignored, and empty input returns no rows.
    """
    return _compute_components(docs, similarity, id_col, text_col).selectExpr(
        "key.id", "size AS n_shingles", "first.id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component (see `similarity_components`).

    All columns are preserved. Rows with the same id and text are deduplicated, even if they
    contain no words.
    """
    keep_keys = (
        _compute_components(docs, similarity, id_col, text_col)
        .where("key = first")
        .select("key")
    )
    keyed = pack_row(docs, key=document_key(id_col, text_col)).dropDuplicates(["key"])
    return unpack_row(keyed.join(keep_keys.distinct(), "key", "semi"))


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The pairs have columns `one_id`, `other_id` and `jaccard`, with each set represented by its
    smallest document id. The mapping has `id` and that `representative_id` for each input row.
    Edge cases are handled as in `similarity_components`. Prefer that function if only the groups
    are needed, as the number of pairs is quadratic in the size of a near-duplicate group.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        rows, sets = _build_index(scratch, docs, similarity, id_col, text_col)
        min_ids = rows.dropna(subset="set_digest").groupBy("set_digest")
        min_ids = min_ids.agg(F.min("key.id").alias("least"))
        members = _build_prefix_members(sets)
        pairs = generate_candidate_pairs(
            members, members, F.expr("a.node < b.node")
        ).select("one", "other")
        nodes = sets.join(min_ids, "set_digest").select(
            "node", "size", "shared", "least"
        )
        a, b = F.col("a"), F.col("b")
        edges = with_both_nodes(scratch.store(pairs.distinct()), nodes)
        edges = edges.where(similarity.holds(a, b)).select(
            a["least"].alias("one_id"),
            b["least"].alias("other_id"),
            (
                _intersection_size(a, b)
                / (a["size"] + b["size"] - _intersection_size(a, b))
            ).alias("jaccard"),
        )
        membership = join_lookup_tables(
            rows, {"set_digest": min_ids}, ["row"]
        ).selectExpr("key.id", "coalesce(least, key.id) AS representative_id")
        return materialize(edges), materialize(membership)


def _intersection_size(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a["shared"], b["shared"])).cast("bigint")


def _compute_components(
    docs: DataFrame, similarity: ShingleSimilarity, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key` and set `size`, with its component's minimum key (`first`) and size."""
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        rows, sets = _build_index(scratch, docs, similarity, id_col, text_col)
        nodes = sets.select("node", "size", "shared")
        union_find = link_buckets(
            scratch, _build_prefix_members(sets), nodes, similarity.holds
        )
        roots = union_find.find(sets.select("node", "set_digest")).drop("node")
        rows_with_root = join_lookup_tables(rows, {"set_digest": roots}, ["row"])
        components = rows_with_root.dropna(subset="root").groupBy("root")
        components = components.agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        )
        return materialize(
            join_lookup_tables(
                rows_with_root, {"root": components}, ["row"]
            ).selectExpr(
                "key",
                "size",
                "nvl(first, key) AS first",
                "nvl(rows, 1) AS component_size",
            )
        )


def _build_index(
    scratch: Scratch,
    docs: DataFrame,
    similarity: ShingleSimilarity,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document metadata, and the distinct sets that could match, each with a `node` id."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    with Scratch(scratch.spark, "shingles") as shingle_scratch:
        blocks = store_in_blocks(shingle_scratch, texts, _BLOCK_BYTES)
        num_shards = max(
            blocks.select("block").distinct().count(), shuffle_partitions(scratch.spark)
        )
        block_counts = map_blocks(
            blocks.select("block", "text"),
            lambda block: _count_shingles(block, similarity.words, num_shards),
            "shard bigint, tokens array<int>, counts array<int>",
        )
        frequencies = block_counts.groupBy("shard").applyInArrow(
            _count_repeated_tokens, block_counts.schema
        )
        indexed = map_blocks_with_lookup(
            blocks,
            shingle_scratch.store(frequencies),
            lambda block, corpus_counts: _index_block(
                block, corpus_counts, similarity, num_shards
            ),
            from_arrow_schema(_INDEX_SCHEMA).add(blocks.schema["key"]),
        )
        indexed = scratch.store(indexed)
    sets = (
        indexed.drop("row", "key")
        .dropna(subset="set_digest")
        .dropDuplicates(["set_digest"])
    )
    return indexed.select("row", "key", "size", "set_digest"), scratch.store_numbered(
        sets, "node"
    )


def _build_prefix_members(sets: DataFrame) -> DataFrame:
    """Return one row per set and token combination.

    `appeal` is the pivot priority, highest for the set whose `max_partner` most exceeds its size.
    """
    members = sets.select(
        "node", "size", F.inline(F.arrays_zip("bucket", "max_partner"))
    )
    return members.withColumn("appeal", F.col("max_partner") - F.col("size"))


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, row_indices = split_words(texts)
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes.view(np.int64)[words.indices.to_numpy()]
    sets = []
    for word_hashes in np.split(
        hashes, np.searchsorted(row_indices, np.arange(1, len(texts)))
    ):
        shingles = word_hashes[: max(len(word_hashes) - shingle_size + 1, 1)]
        for offset in range(1, min(shingle_size, len(word_hashes))):
            shingles = (
                shingles * _ODD_MULTIPLIER
                + word_hashes[offset : offset + len(shingles)]
            )
        sets.append(run_length_encode(np.sort(shingles))[0])
    return sets


def _counter_keys(tokens: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each token's counter key: the shard in the high half, 32 hash bits in the low half.

    Key collisions overestimate token frequencies but never cause a missed match.
    """
    return ((tokens >> 32) % num_shards << 32) | (tokens & 0xFFFFFFFF)


def _count_shingles(
    block: pa.RecordBatch, shingle_size: int, num_shards: int
) -> dict[str, object]:
    tokens = np.concatenate(_shingle_sets(block["text"], shingle_size))
    keys, counts = run_length_encode(np.sort(_counter_keys(tokens, num_shards)))
    shard_ids, lengths = run_length_encode(keys >> 32)
    return {
        "shard": shard_ids,
        "tokens": to_list_array(keys.astype(np.int32), lengths),
        "counts": to_list_array(counts.astype(np.int32), lengths),
    }


def _flatten_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten token counts into parallel arrays of row indices, counter keys and counts."""
    row_indices = np.repeat(
        np.arange(len(tallies)), pc.list_value_length(tallies["tokens"]).to_numpy()
    )
    low_bits = pc.list_flatten(tallies["tokens"]).to_numpy().view(np.uint32)
    counts = pc.list_flatten(tallies["counts"]).to_numpy()
    return (
        row_indices,
        (tallies["shard"].to_numpy()[row_indices] << 32) | low_bits,
        counts,
    )


def _count_repeated_tokens(tallies: pa.Table) -> pa.Table:
    """For each block, return the corpus-wide counts of its tokens that occur more than once."""
    row_indices, keys, counts = _flatten_counts(tallies)
    order = np.sort((keys << 32) | np.arange(len(keys))) & 0xFFFFFFFF
    _, lengths = run_length_encode(keys[order])
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    totals = np.empty(len(keys), np.int32)
    totals[order] = np.minimum(np.bincount(group_ids, counts[order]), 2**31 - 1)[
        group_ids
    ]
    is_repeated = totals > 1
    row_lengths = np.bincount(row_indices[is_repeated], minlength=len(tallies))
    return pa.table(
        {
            "shard": tallies["shard"],
            "tokens": to_list_array(keys[is_repeated].astype(np.int32), row_lengths),
            "counts": to_list_array(totals[is_repeated], row_lengths),
            "block": tallies["block"],
        }
    )


def _index_block(
    block: pa.RecordBatch,
    corpus_counts: pa.Table,
    similarity: ShingleSimilarity,
    num_shards: int,
) -> pa.Table:
    """Index a block's documents, recording only the size if too few tokens are shared to match."""
    _, lookup_keys, counts = _flatten_counts(corpus_counts)
    order = np.argsort(lookup_keys)
    lookup_keys = np.append(lookup_keys[order], 2**63 - 1)
    counts = np.append(counts[order], 1)
    threshold, entries = similarity.ratio, []
    for row_id, tokens in zip(
        block["row"].to_numpy(), _shingle_sets(block["text"], similarity.words)
    ):
        keys = _counter_keys(tokens, num_shards)
        positions = np.searchsorted(lookup_keys, keys)
        frequencies = np.where(lookup_keys[positions] == keys, counts[positions], 1)
        shared_tokens = tokens[frequencies > 1]
        entry = {"row": row_id, "size": len(tokens)}
        if len(shared_tokens) and len(shared_tokens) >= threshold * len(tokens):
            entry["bucket"], entry["max_partner"] = compute_signatures(
                tokens, frequencies, similarity
            )
            entry |= {
                "set_digest": xxhash.xxh3_128_digest(tokens),
                "shared": shared_tokens,
            }
        entries.append(entry)
    return pa.Table.from_pylist(entries, _INDEX_SCHEMA).append_column(
        "key", block["key"]
    )


def compute_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, similarity: ShingleSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted set's token-combination signatures and the maximum set size each can match.

    Any two similar sets share a signature for which each is within the other's size bound.

    Tokens are hash-partitioned into groups and combined only within a group, which keeps the
    number of signatures linear in the set size. The group count depends on the larger set of a
    pair, so each set is indexed for every group count that a matching set could require.
    """
    order = np.argsort(frequencies, kind="stable")
    tokens, threshold = tokens[order], similarity.ratio
    arity = 1 + np.searchsorted(similarity.class_limits, frequencies[order])
    # Maximum number of shared tokens that fit in one group per class without forming a combination.
    slack_per_group = sum(range(len(similarity.class_limits) + 1))
    min_level, max_level = (
        (overlap // (2 * slack_per_group or 1)).bit_length()
        for overlap in (math.ceil(threshold * len(tokens)), len(tokens))
    )
    per_level = [
        (
            _prefix_combinations(tokens, arity, 2 ** (level - 1), threshold)
            if level
            else _prefix_combinations(tokens, np.ones_like(arity), 1, threshold)
        )
        for level in range(min_level, max_level + 1)
    ]
    combinations, miss_counts = map(np.concatenate, zip(*per_level))
    order = np.argsort(miss_counts)
    combinations, first_idx = np.unique(combinations[order], return_index=True)
    overlap = len(tokens) - miss_counts[order[first_idx]]
    numerator, denominator = threshold.as_integer_ratio()
    return combinations, overlap * (numerator + denominator) // numerator - len(tokens)


def _prefix_combinations(
    tokens: np.ndarray, arity: np.ndarray, num_groups: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token combinations in the prefix and the miss count of each.

    The miss count is the minimum number of tokens that another set lacks if it shares no earlier
    combination. A set that shares no combination of `arity` tokens has at most `arity - 1` of a
    group's tokens. The prefix ends once the remaining overlap is too small to meet the threshold.
    """
    group_ids = arity * num_groups + (tokens >> 16) % num_groups
    group_order = np.argsort(group_ids, kind="stable")
    _, group_sizes = run_length_encode(group_ids[group_order])
    rank_in_group = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    ends_combination = np.empty(len(tokens), bool)
    ends_combination[group_order] = rank_in_group + 1 >= arity[group_order]
    miss_counts = (np.cumsum(ends_combination) - ends_combination)[group_order]
    tokens = tokens[group_order]
    arity = arity[group_order]

    last_idx = first_idx = np.flatnonzero(
        miss_counts <= len(tokens) - math.ceil(threshold * len(tokens))
    )
    partial_hashes = tokens[last_idx]
    combinations = []
    combination_misses = []
    for num_tokens in range(1, arity[last_idx].max() + 1):
        is_complete = arity[last_idx] == num_tokens
        combinations.append(partial_hashes[is_complete])
        combination_misses.append(miss_counts[last_idx[is_complete]])
        fanout = np.where(is_complete, 0, rank_in_group[first_idx])
        last_idx = np.repeat(last_idx, fanout)
        first_idx = concat_ranges(first_idx - fanout, fanout)
        partial_hashes = (
            np.repeat(partial_hashes, fanout) * _ODD_MULTIPLIER + tokens[first_idx]
        )
    return np.concatenate(combinations), np.concatenate(combination_misses)
