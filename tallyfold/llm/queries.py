"""Corpus queries over the standard tables, with equivalent DuckDB SQL where possible."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import bm25, bpe, pii
from tallyfold.llm.captures import assemble_captures
from tallyfold.llm.corpus import DOCUMENTS, PAGES, is_held_out
from tallyfold.llm.exact_dedup import find_exact_duplicates
from tallyfold.llm.jaccard_join import similarity_components
from tallyfold.llm.language_id import identify_language, train_dictionaries
from tallyfold.llm.line_dedup import dedup_lines
from tallyfold.llm.lm_scoring import score_documents
from tallyfold.llm.mixing import plan_mix
from tallyfold.llm.pii_examples import generate_synthetic_examples
from tallyfold.llm.warc import read_warc, write_warc
from tallyfold.operators.ordering import number_rows
from tallyfold.operators.skew import join_lookup_tables
from tallyfold.session import materialize, make_scratch_path

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+')"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the regex-matched spans."""
    model = pii.train_pii_model(generate_synthetic_examples(spark))
    with_spans = pii.find_pii(DOCUMENTS.read(spark, data_dir), model)
    pattern_spans = F.filter("spans", lambda span: ~span["by_model"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_spans.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree and unigram models, holding out 10% from training."""
    scored = score_documents(
        DOCUMENTS.read(spark, data_dir), ~is_held_out("doc_id", 10)
    )
    return scored.select(
        F.col("id").alias("doc_id"),
        is_held_out("id", 10).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by compression, holding out 20% from training.

    Low-confidence predictions are flagged as `rejected`.
    """
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", is_held_out("doc_id", 5)
    )
    predictions = identify_language(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each page's capture."""
    archive_dir = make_scratch_path(spark, "archives")
    write_warc(PAGES.read(spark, data_dir), archive_dir)
    is_metadata = F.col("record_type") == "metadata"
    records = read_warc(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).alias(
            "payload_digest"
        ),
        F.when(
            is_metadata, F.get_json_object(F.col("payload").cast("string"), "$.page_id")
        )
        .cast("bigint")
        .alias("page_id"),
    )
    pages = materialize(
        assemble_captures(records).selectExpr(
            "capture_id",
            "response.record_type",
            "response.refers_to",
            "struct(metadata[0].page_id, response.payload_bytes, response.payload_digest) AS own",
            "size(requests) + size(metadata) + 1 AS n_records",
        )
    )
    responses = pages.selectExpr("capture_id AS refers_to", "own AS original")
    revisited = responses.join(
        pages.select("refers_to").distinct(), "refers_to", "semi"
    )
    return join_lookup_tables(
        pages, {"refers_to": revisited}, ["capture_id"]
    ).selectExpr(
        "own.page_id",
        "nvl(original, own).payload_bytes AS payload_bytes",
        "nvl(original, own).payload_digest AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "n_records",
    )


ARCHIVED_PAGES_SQL = """
WITH measured AS (
  SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes FROM pages
), ranked AS (
  SELECT *, payload_bytes >= 1000 AND row_number() OVER equal > 1 AS revisits,
         first(page_id) OVER equal AS original
  FROM measured WINDOW equal AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to, 3 AS n_records
FROM ranked
"""


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    """Load the 50,257-token byte-level BPE vocabulary from `tokenizer_dir` or $TOKENIZER_DIR."""
    return bpe.ByteBpe(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )


def encode_with_digests(docs: DataFrame, vocabulary: bpe.ByteBpe) -> DataFrame:
    """Encode each document to `token_ids`, with SHA-256 digests of the ids and decoded text."""
    return bpe.encode_documents(docs, vocabulary, round_trip=True).select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    docs = DOCUMENTS.read(spark, data_dir)
    return encode_with_digests(docs, load_standard_vocabulary()).drop("token_ids")


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "position")
    return numbered.selectExpr("source", "(position - 1) % 3 + 1 AS weight")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a source mix with round-robin weights."""
    docs = DOCUMENTS.read(spark, data_dir)
    mix_plan = plan_mix(docs, round_robin_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return similarity_components(DOCUMENTS.read(spark, data_dir)).withColumnRenamed(
        "id", "doc_id"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
  SELECT row_number() OVER () AS node, doc_id, {_WORDS_SQL} AS words FROM documents
), shingles AS MATERIALIZED (
  SELECT DISTINCT node, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text,
                                  lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
  FROM (SELECT node, len(words) AS total, unnest(words) AS word, unnest(range(total)) AS place
        FROM nodes)
  WINDOW text AS (PARTITION BY node ORDER BY place) QUALIFY place = 0 OR place + 5 <= total
), sets AS MATERIALIZED (
  SELECT node, doc_id, count(shingle) AS size
  FROM nodes LEFT JOIN shingles USING (node) GROUP BY node, doc_id
), postings AS (
  SELECT node, size, shingle FROM sets JOIN shingles USING (node)
), links AS MATERIALIZED (
  SELECT a.node AS one, b.node AS other FROM postings a JOIN postings b USING (shingle)
  GROUP BY a.node, b.node, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
  SELECT node, node AS target FROM sets
  UNION
  SELECT node, other FROM reached JOIN links ON target = one
)
SELECT own.doc_id, own.size AS n_shingles, min(met.doc_id) AS component_id,
       count(*) AS component_size
FROM sets own JOIN reached USING (node) JOIN sets met ON target = met.node
GROUP BY own.node, own.doc_id, n_shingles
"""


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document with an id divisible by 100."""
    docs = DOCUMENTS.read(spark, data_dir)
    hits = bm25.search(bm25.build_index(docs), docs.filter("doc_id % 100 = 0"), k=10)
    return hits.withColumnRenamed("id", "doc_id")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    return dedup_lines_and_update_length(DOCUMENTS.read(spark, data_dir))


def dedup_lines_and_update_length(docs: DataFrame) -> DataFrame:
    """Apply `dedup_lines` and recompute `n_chars` from the deduplicated text."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    groups = find_exact_duplicates(DOCUMENTS.read(spark, data_dir))
    return groups.withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"})


EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT_SQL} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""
