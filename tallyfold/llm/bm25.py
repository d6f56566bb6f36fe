"""Exact top-k BM25 search over a sharded inverted index, with block-max WAND pruning.

Every shard scores with corpus-wide statistics, so merging the per-shard top `k` gives the exact
global top `k`. Within a shard, a document is only scored if its upper bound reaches the threshold,
which is the k-th best score so far (Ding and Suel, 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
    rebatch_by_bytes,
    split_words,
)
from tallyfold.llm.corpus import ascii_lower, text_or_empty, words
from tallyfold.llm.scratch import Scratch
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.ordering import number_rows, top_per_group
from tallyfold.session import materialize, session_settings

# A segment has at most 65,536 documents, so a posting's document index fits in two bytes.
_DOC_BITS = 16
_BLOCK_DOCS = 32
_MAX_SEGMENTS_PER_SHARD = 16
_MAX_PROBES = 2**20
# Cap on the summed upper bounds of unscanned posting lists, as a fraction of the threshold. Any
# value below 1 is exact; a higher one scans fewer postings but leaves more pivots to probe.
_TAIL_SHARE = 0.3
# Per-term scores are rounded to fixed point, so their sum does not depend on summation order.
_FIXED_POINT_SCALE = 2.0**30
# Segments are large rows, and a task needs only one at a time.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}


def build_index(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Build an inverted index with one row per segment of about `segment_bytes` of text.

    The index is a regular DataFrame: save it for reuse, or append the index of more documents.
    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. Every row is a document,
    including duplicates and rows with a null id. Null or empty texts count towards the corpus
    statistics but never match. Texts may have any length, and other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = (
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, lengths array<bigint>, "
        "terms array<string>, doc_counts array<int>, postings binary, frequencies binary"
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment_row, rebatch_by_bytes(batches, segment_bytes))

    return texts.mapInArrow(build_segments, schema)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    k1: float = 1.2,
    b: float = 0.75,
    terms_per_block: int = 4_000_000,
) -> DataFrame:
    """Return the top `k` documents for each query as `query_id`, `rank`, `id` and `score`.

    The score is the sum over distinct query terms of `idf * tf * (k1 + 1) / (tf + k1 * (1 - b +
    b * length / mean length))` with `idf = ln(1 + (N - df + 0.5) / (df + 0.5))`. Ties are broken by
    ascending id, nulls last. Only documents containing a query term are returned, so a null or
    empty query, or an empty table, yields no rows. Query rows with the same id, including null,
    are merged into one query.

    Neither side is broadcast or collected. Queries are grouped into blocks of about
    `terms_per_block` terms, and each task streams one shard's segments against one block.
    """
    spark = index.sparkSession
    with Scratch(spark, "search") as scratch, session_settings(
        spark, _SMALL_ARROW_BATCH_CONF
    ):
        segments = scratch.store_numbered(index, "segment")
        doc_lengths = segments.select(F.explode("lengths").alias("length"))
        num_docs, total_length = doc_lengths.agg(F.count("*"), F.sum("length")).first()
        params = _ScoringParams(
            k, k1, b, total_length / num_docs if total_length else 1.0
        )
        texts = queries.select(
            F.col(id_col).alias("query_id"), F.col(text_col).alias("text")
        )
        weighted_queries = scratch.store(
            _weight_query_terms(scratch, segments, texts, num_docs)
        )

        hit_schema = weighted_queries.select("query_id").schema[:]
        hit_schema.add("id", index.schema["ids"].dataType.elementType).add(
            "score", "double"
        )
        partitioned = _build_search_partitions(
            segments, weighted_queries, terms_per_block
        )
        hits = partitioned.mapInArrow(
            lambda batches: _search_shard(batches, params), hit_schema
        )
        top_k = top_per_group(
            hits, ["query_id"], [F.desc("score"), F.asc_nulls_last("id")], k
        )
        return materialize(
            top_k.select("query_id", F.col("place").alias("rank"), "id", "score")
        )


def _build_search_partitions(
    segments: DataFrame, queries: DataFrame, terms_per_block: int
) -> DataFrame:
    """Build one partition per (query block, shard) pair, with queries sorted before segments."""
    num_segments = segments.count()
    num_blocks = (
        queries.agg(F.sum(F.size("asked"))).first()[0] or 0
    ) // terms_per_block + 1
    num_cores = segments.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(num_segments / _MAX_SEGMENTS_PER_SHARD),
        min(num_segments, num_cores // num_blocks),
        1,
    )

    # Assign segments round-robin in size order to balance the shards.
    sizes = segments.select("segment", F.size("ids").alias("docs"))
    ranked = number_rows(sizes, ["docs", "segment"], "position")
    shard_lookup = ranked.select(
        "segment", (F.col("position") % num_shards).alias("shard")
    )
    replicated_segments = segments.join(
        broadcast_if_small(shard_lookup), "segment"
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    replicated_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), num_blocks)
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    return (
        replicated_queries.unionByName(replicated_segments, allowMissingColumns=True)
        .repartitionById(
            num_shards * num_blocks,
            (F.col("shard") * num_blocks + F.col("block")).cast("int"),
        )
        .sortWithinPartitions(F.col("asked").isNull())
    )


@dataclass(frozen=True)
class _ScoringParams:
    k: int
    k1: float
    b: float
    mean_length: float


def _build_segment_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, doc_indices = split_words(batch["text"])
    keys, frequencies = run_length_encode(
        np.sort(terms.indices.to_numpy().astype(np.int64) << _DOC_BITS | doc_indices)
    )
    _, doc_counts = run_length_encode(keys >> _DOC_BITS)
    frequency_dtype = np.min_scalar_type(frequencies.max(initial=0)).newbyteorder("<")
    list_columns = {
        "ids": batch["id"],
        "lengths": np.bincount(doc_indices, minlength=len(batch)),
        "terms": terms.dictionary,
        "doc_counts": doc_counts.astype(np.int32),
    }
    return pa.record_batch(
        {
            name: to_list_array(values, [len(values)])
            for name, values in list_columns.items()
        }
        | {"postings": [keys.astype("<u2").tobytes()]}
        | {"frequencies": [frequencies.astype(frequency_dtype).tobytes()]}
    )


def _weight_query_terms(
    scratch: Scratch, segments: DataFrame, queries: DataFrame, num_docs: int
) -> DataFrame:
    """Collect each query's indexed terms and their `idf` into `asked`, by ascending `idf`."""
    term = F.explode(F.array_distinct(words(ascii_lower("text"))))
    query_terms = scratch.store(queries.select("query_id", term.alias("term")))
    vocabulary = broadcast_if_small(
        scratch.store(query_terms.select("term").distinct())
    )
    doc_freq = F.sum("docs")
    weights = (
        segments.select(
            F.inline(F.arrays_zip("terms", "doc_counts")).alias("term", "docs")
        )
        .join(vocabulary, "term", "semi")
        .groupBy("term")
        .agg(F.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
    )
    terms = F.sort_array(F.collect_set(F.struct("idf", "term")))
    return (
        query_terms.join(scratch.store(weights), "term")
        .groupBy("query_id")
        .agg(terms.alias("asked"))
    )


class _Segment:
    """A segment's postings, their BM25 impacts, and the block maxima of its long posting lists."""

    def __init__(self, row: pa.RecordBatch, params: _ScoringParams) -> None:
        doc_lengths = row["lengths"][0].values.to_numpy()
        self.counts = row["doc_counts"][0].values.to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.counts)[:-1]
        self.docs = np.frombuffer(row["postings"][0].as_buffer(), "<u2")
        tf_buffer = row["frequencies"][0].as_buffer()
        tf = np.frombuffer(
            tf_buffer, f"<u{len(tf_buffer) // len(self.docs) if tf_buffer else 1}"
        )
        length_norm = params.k1 * (
            1 - params.b + params.b * doc_lengths / params.mean_length
        )
        self.impacts = tf * (params.k1 + 1) / (tf + length_norm[self.docs])
        term_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        self.keys = term_ids << _DOC_BITS | self.docs

        # Long lists average at least one posting per block, so maxima never outnumber postings.
        self.blocks = -(-len(doc_lengths) // _BLOCK_DOCS)
        self.is_long = self.counts >= self.blocks
        self.long_rank = np.cumsum(self.is_long) - 1
        self.block_max = np.zeros((self.is_long.sum(), self.blocks))
        long_postings = np.flatnonzero(self.is_long[term_ids])
        flat_indices = (
            self.long_rank[term_ids[long_postings]] * self.blocks
            + self.docs[long_postings] // _BLOCK_DOCS
        )
        np.maximum.at(
            self.block_max.reshape(-1), flat_indices, self.impacts[long_postings]
        )
        self.list_max = np.zeros(len(self.counts))
        self.list_max[self.is_long] = self.block_max.max(axis=1)

    def competitive(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate documents for the top `k` and their scores.

        The tail consists of long posting lists whose summed upper bounds stay below the threshold.
        They cannot produce a hit on their own, so they are not scanned. A document in the other
        lists (the head) is a pivot if its head score plus the tail's maxima for its block reaches
        the threshold. The tail is only probed at pivots, which are found in one vectorized pass.
        """
        upper_bounds = np.cumsum(weights * self.list_max[terms] + 1)
        in_tail = self.is_long[terms] & (upper_bounds < _TAIL_SHARE * threshold)
        head, tail = terms[~in_tail], terms[in_tail]

        postings = concat_ranges(self.starts[head], self.counts[head])
        term_scores = np.rint(
            np.repeat(weights[~in_tail], self.counts[head]) * self.impacts[postings]
        )
        head_scores = np.bincount(
            self.docs[postings], term_scores, self.blocks * _BLOCK_DOCS
        )
        if not threshold and k < len(head_scores):
            threshold = np.partition(head_scores, -k)[-k]
        tail_max = weights[in_tail] @ self.block_max[self.long_rank[tail]] + len(tail)
        min_head_scores = np.maximum(threshold - tail_max, 1)
        pivots = np.flatnonzero(
            head_scores.reshape(self.blocks, -1) >= min_head_scores[:, None]
        )

        scores = head_scores[pivots]
        if len(tail):
            chunk_size = _MAX_PROBES // len(tail) + 1
            for start in range(0, len(pivots), chunk_size):
                chunk = slice(start, start + chunk_size)
                scores[chunk] += self._probe(tail, weights[in_tail], pivots[chunk])
        return pivots[scores >= threshold], scores[scores >= threshold]

    def _probe(
        self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        probe_keys = terms[:, None] << _DOC_BITS | docs
        indices = np.minimum(np.searchsorted(self.keys, probe_keys), len(self.keys) - 1)
        impacts = self.impacts[indices] * (self.keys[indices] == probe_keys)
        return np.rint(weights[:, None] * impacts).sum(axis=0)


class _TopKCollector:
    """Running top-k documents for a block of queries. The k-th score is the pruning threshold."""

    def __init__(self, queries: pa.RecordBatch, params: _ScoringParams) -> None:
        self._scoring = params
        self._query_ids = queries["query_id"]
        query_terms = queries["asked"].flatten()
        self._words = query_terms.field("term").dictionary_encode()
        self._weights = query_terms.field("idf").to_numpy() * _FIXED_POINT_SCALE
        self._borders = lengths_to_offsets(queries["asked"].value_lengths().to_numpy())[
            1:-1
        ]
        # Documents are referenced by their index in the sorted ids, which also breaks ties.
        self._ids = queries["ids"].flatten()
        self._docs = np.zeros((len(queries), params.k), np.int64)
        self._scores = np.zeros((len(queries), params.k))

    def search(self, row: pa.RecordBatch) -> None:
        segment = _Segment(row, self._scoring)
        id_ranks = self._add_ids(row)
        k = self._scoring.k
        terms = pc.index_in(self._words.dictionary, row["terms"][0].values)
        terms = (
            terms.fill_null(-1)
            .to_numpy()
            .astype(np.int64)[self._words.indices.to_numpy()]
        )
        matched = np.flatnonzero(terms >= 0)
        for query, indices in enumerate(
            np.split(matched, np.searchsorted(matched, self._borders))
        ):
            threshold = self._scores[query, -1]
            docs, scores = segment.competitive(
                terms[indices], self._weights[indices], threshold, k
            )
            if len(docs):
                scores = np.concatenate([self._scores[query], scores])
                docs = np.concatenate([self._docs[query], id_ranks[docs]])
                top_k = np.lexsort([docs, -scores])[:k]
                self._scores[query], self._docs[query] = scores[top_k], docs[top_k]

    def hits(self) -> pa.RecordBatch:
        is_hit = self._scores > 0
        return pa.record_batch(
            {
                "query_id": self._query_ids.take(np.nonzero(is_hit)[0]),
                "id": self._ids.take(self._docs[is_hit]),
                "score": self._scores[is_hit] / _FIXED_POINT_SCALE,
            }
        )

    def _add_ids(self, row: pa.RecordBatch) -> np.ndarray:
        """Merge a segment's ids into the sorted id array and return their indices in it."""
        num_existing = len(self._ids)
        ids = pa.concat_arrays([self._ids, row["ids"][0].values])
        order = pc.sort_indices(ids).to_numpy()
        id_ranks = np.argsort(order)
        self._ids, self._docs = ids.take(order), id_ranks[self._docs]
        return id_ranks[num_existing:]


def _search_shard(
    batches: Iterator[pa.RecordBatch], params: _ScoringParams
) -> Iterator[pa.RecordBatch]:
    """Yield the hits for a partition holding a block of queries followed by a shard's segments."""
    query_batches, collector = [], None
    for batch in batches:
        num_queries = batch["ids"].null_count
        if num_queries:
            query_batches.append(batch.take(np.arange(num_queries)))
        for row_index in range(num_queries, len(batch) if query_batches else 0):
            collector = collector or _TopKCollector(
                pa.concat_batches(query_batches), params
            )
            collector.search(batch.slice(row_index, 1))
    if collector:
        yield collector.hits()
