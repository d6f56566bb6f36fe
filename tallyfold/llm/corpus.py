"""Corpus table definitions and shared column expressions for texts and documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnLike, alias_columns, as_column
from tallyfold.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnLike) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged.

    Lowercasing whole ASCII runs is about twice as fast as `translate`.
    """
    runs = F.regexp_extract_all(text, F.lit(r"[A-Z][\x00-\x7F]*|[^A-Z]+"), 0)
    lowercased = F.transform(
        runs,
        lambda run: F.when(F.ascii(run).between(65, 90), F.lower(run)).otherwise(run),
    )
    return F.array_join(lowercased, "")


def words(text: ColumnLike) -> Column:
    """Split text into words on ASCII whitespace. Null input yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def is_held_out(doc_id: ColumnLike, num_folds: int) -> Column:
    """Return whether a document hashes to the holdout fold, one of `num_folds` folds.

    The result is null for a null id; such documents are also excluded from training.
    """
    return F.crc32(as_column(doc_id).cast("string").cast("binary")) % num_folds == 0


def document_key(doc_id: ColumnLike, text: ColumnLike) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids.

    Keys sort by id, nulls last. All fields are nullable to match the stored schema, so a join
    with stored keys needs no cast and can reuse the existing partitioning.
    """
    doc_id, text = as_column(doc_id), as_column(text)
    return F.struct(
        F.when(doc_id.isNull(), True).alias("anonymous"),
        doc_id.alias("id"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("text_hash"),
    )


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return docs.select(F.struct("*").alias("row"), *alias_columns(columns))


def unpack_row(df: DataFrame, results: Mapping[str, Column] | None = None) -> DataFrame:
    """Reverse `pack_row` and add the `results` columns, replacing any with the same name."""
    columns = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    columns_by_name = {
        name.lower(): column.alias(name)
        for name, column in (columns | (results or {})).items()
    }
    return df.select(*columns_by_name.values())
