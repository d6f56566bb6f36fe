"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage consumes the full output of the previous stage and is written to shared storage as
Parquet. Stages read only the columns in the documents schema, so any extra columns are dropped.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfold.llm import queries
from tallyfold.llm.corpus import DOCUMENTS
from tallyfold.llm.jaccard_join import drop_near_duplicates
from tallyfold.llm.language_id import identify_language, train_dictionaries
from tallyfold.llm.mixing import plan_mix, replicate_rows
from tallyfold.session import build_session, make_scratch_path
from tallyfold.sources.outputs import publishing, write_table


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified confidently.

    The classifier is trained on all documents that have a `lang`; if none do, all are rejected.
    Documents with null text or no letters are dropped. Duplicate rows and rows with a null ID,
    source or language are retained, and `lang` is left unchanged.
    """
    classified_df = identify_language(
        _select_document_columns(docs), train_dictionaries(docs)
    )
    return _select_document_columns(classified_df.filter("NOT rejected"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence.

    Documents with no remaining lines are dropped. Null and blank texts pass through unchanged,
    and rows are deduplicated by ID and text.
    """
    return queries.dedup_lines_and_update_length(_select_document_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate cluster.

    Documents with no words are retained without clustering. Rows are deduplicated by ID and text.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that per-source word counts follow the source weights.

    Replicated rows keep their `doc_id`. A null source is treated as a separate source, and
    documents with no words are dropped.
    """
    return _select_document_columns(
        replicate_rows(
            plan_mix(_select_document_columns(docs), queries.round_robin_weights(docs))
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token IDs, with digests of the IDs and of the decoded text.

    Each replica produces its own output row. Null text produces no tokens.
    """
    return queries.encode_with_digests(docs, queries.load_standard_vocabulary())


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in the data directory `sf_dir`."""
    scratch_dir = make_scratch_path(spark, "pipeline")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*StructType.fromDDL(DOCUMENTS.schema).names)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    DOCUMENTS.check(spark, args.data)
    with publishing(spark, args.output) as staging:
        run(spark, args.data).write.parquet(staging.path)


if __name__ == "__main__":
    main()
