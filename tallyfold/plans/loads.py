"""Load jobs for persisted tables: the typed sales ledger, current counts and current sales."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.casts import coerce_date, from_cents, to_cents
from tallyfold.functions.periods import timestamp_ntz_literal
from tallyfold.operators.latest import latest_per_key
from tallyfold.plans.feed import CITY_USER_KEYS, select_with_parsed_count
from tallyfold.sources.batches import BatchTable
from tallyfold.sources.outputs import fingerprint, write_once
from tallyfold.sources.tables import SALE_RECORDS


def load_sales(
    spark: SparkSession, data_dir: str, output_path: str, *, replace: bool = False
) -> None:
    """Write the ledger with parsed dates, partitioned by year, and quarantine undated rows.

    A single write produces both `outcome=dated` and `outcome=undated` under `output_path`, so the
    two partitions always come from the same run. Rerunning on the same input is a no-op.
    """
    partition_cols = ["outcome", "sale_year"]

    def build_output() -> DataFrame:
        parsed_df = SALE_RECORDS.read(spark, data_dir).withColumn(
            "sale_day", coerce_date("sale_date")
        )
        outcome = F.when(F.col("sale_day").isNull(), "undated").otherwise("dated")
        output_df = parsed_df.withColumns(
            {"outcome": outcome, "sale_year": F.year("sale_day")}
        )
        # Rebalance to avoid small files in each year's partition and to split large partitions.
        return output_df.hint("rebalance", *partition_cols)

    SALE_RECORDS.check(spark, data_dir)
    lineage = {"ledger": fingerprint(spark, SALE_RECORDS.path(data_dir))}
    write_once(
        spark,
        build_output,
        output_path,
        lineage,
        partition_by=partition_cols,
        replace=replace,
    )


def read_loaded_sales(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the output of `load_sales` and return its dated and undated rows separately."""
    schema = f"{SALE_RECORDS.schema}, sale_day date, outcome string, sale_year int"
    sales = spark.read.schema(schema).parquet(path)
    dated_df = sales.filter(F.col("outcome") == "dated").drop("outcome")
    undated_df = sales.filter(F.col("outcome") == "undated").drop(
        "outcome", "sale_day", "sale_year"
    )
    return dated_df, undated_df


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return yearly control totals for `load_sales` output; quarantined rows have a null year."""
    dated_df, undated_df = read_loaded_sales(spark, path)
    return (
        dated_df.unionByName(undated_df, allowMissingColumns=True)
        .groupBy("sale_year")
        .agg(
            F.count("*").alias("row_count"),
            from_cents(F.sum(to_cents("sales"))).alias("sales_sum"),
            from_cents(F.sum(to_cents("discount"))).alias("discount_sum"),
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
        )
    )


def current_counts_table(spark: SparkSession, table_path: str) -> BatchTable:
    """Return the table that stores the latest report per city and user."""
    return BatchTable(
        spark,
        table_path,
        "city_id string, user_id string, report_id bigint, school_id string, last_count int",
        combine=lambda df: latest_per_key(df, CITY_USER_KEYS, ["report_id"]),
    )


def upsert_counts(reports: DataFrame, table_path: str) -> None:
    """Upsert a batch of reports into `current_counts_table`; idempotent and order-independent."""
    updates_df = select_with_parsed_count(
        reports, *CITY_USER_KEYS, "report_id", "school_id"
    )
    table = current_counts_table(reports.sparkSession, table_path)
    table.upsert(updates_df.withColumnRenamed("cnt_value", "last_count"))


def current_sales_table(spark: SparkSession, table_path: str) -> BatchTable:
    """Return the table that stores each sale's latest version and first booking timestamp."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            df, ["id"], ["booked_at"], earliest=F.min("first_booked_at")
        )
        return latest_df.withColumn("first_booked_at", F.col("earliest")).drop(
            "earliest"
        )

    schema = f"{SALE_RECORDS.schema}, first_booked_at timestamp_ntz"
    return BatchTable(spark, table_path, schema, combine=get_latest_versions)


def upsert_sales(sales: DataFrame, table_path: str) -> None:
    """Upsert a batch of sales into `current_sales_table`; idempotent and order-independent."""
    table = current_sales_table(sales.sparkSession, table_path)
    table.upsert(sales.withColumn("first_booked_at", F.col("booked_at")))


def split_into_yearly_batches(df: DataFrame, timestamp_col: str) -> Iterator[DataFrame]:
    """Yield one batch per calendar year of `timestamp_col`, which must not contain nulls."""
    years = df.select(F.year(timestamp_col).alias("year")).distinct().collect()
    for year in sorted(row.year for row in years):
        start = datetime.min.replace(year=year)
        end = datetime.max.replace(year=year)
        yield df.filter(
            F.col(timestamp_col).between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
