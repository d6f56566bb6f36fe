"""Batch jobs over directories of activity text files.

Each line has the tab-separated fields `city_id`, `school_id`, `user_id` and `cnt`. Records are
deduplicated by city and user, regardless of school, keeping the latest by file name and then line
position. Lines with fewer than four fields are rejected.
"""

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.casts import coerce_int
from tallyfold.functions.columns import sum_or_zero
from tallyfold.functions.text import render_pair
from tallyfold.operators.aggregates import register_sum_latest
from tallyfold.operators.latest import sum_latest_per_key
from tallyfold.operators.ordering import sort_by_composite_key
from tallyfold.operators.skew import with_shard
from tallyfold.operators.sums import DEFAULT_BASELINE, add_baseline_rows
from tallyfold.session import materialize, make_scratch_path
from tallyfold.sources import text
from tallyfold.sources.outputs import (
    fingerprint,
    require_publishable,
    write_once,
    write_table,
)
from tallyfold.sources.tables import inline_table

FIELDS = ("city_id", "school_id", "user_id", "cnt")

_INGESTED_SCHEMA = (
    "file_name string, line_pos bigint, city_id string, school_id string, user_id string, "
    "cnt int, line string, outcome string"
)
_log = logging.getLogger(__name__)


def parse_activity(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each line into four added columns, with `cnt` as a nullable int. See `parse_tsv`."""
    return text.parse_tsv(lines, FIELDS, strict=strict).withColumn(
        "cnt", coerce_int("cnt")
    )


def city_totals(
    spark: SparkSession,
    input_dir: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Return the total `cnt` per city, using each user's latest record.

    Rejected lines are written to the `quarantine` table, which defaults to a scratch path. The
    path is logged. In `strict` mode the job fails on the first rejected line instead.
    """
    if quarantine and not strict:
        require_publishable(spark, quarantine, replace=replace)
    records = parse_activity(text.read_lines(spark, input_dir), strict=strict)
    # Each rejected line forms its own group in the aggregation, so a single scan of the files
    # produces both the totals and the quarantine table.
    rejected_key = F.when(F.col("is_short"), F.struct(*text.LINE_ORDER, "line"))
    flagged = records.withColumn("rejected", rejected_key)
    with text.pin_split_size(spark):
        aggregated = materialize(
            sum_latest_per_key(
                flagged, ["city_id", "rejected"], "user_id", "cnt", text.LINE_ORDER
            )
        )
    if not strict:
        quarantine = quarantine or make_scratch_path(spark, "rejected-lines")
        rejected_lines = aggregated.filter(F.col("rejected").isNotNull()).select(
            "rejected.*"
        )
        write_table(
            rejected_lines.select("file_name", "line"), quarantine, replace=replace
        )
        _log.info("rejected lines are in %s", quarantine)
    return aggregated.filter(F.col("rejected").isNull()).select(
        "city_id", F.col("total").alias("cnt")
    )


def city_report(
    spark: SparkSession,
    input_dir: str,
    baseline: int = DEFAULT_BASELINE,
    *,
    quarantine: str | None = None,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Return `city_totals` plus a baseline row per city, sorted and numbered in `sort_pos`."""
    totals = city_totals(
        spark, input_dir, quarantine=quarantine, strict=strict, replace=replace
    )
    return sort_by_composite_key(
        add_baseline_rows(totals, "cnt", baseline), "city_id", "cnt"
    )


def export_city_totals(
    spark: SparkSession,
    input_dir: str,
    target: str,
    baseline: int = DEFAULT_BASELINE,
    *,
    files: int = 2,
    quarantine: str | None = None,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write `city_totals` and baselines as `(city,cnt)` lines in balanced files; read them back."""
    require_publishable(spark, target, replace=replace)
    totals = city_totals(
        spark, input_dir, quarantine=quarantine, strict=strict, replace=replace
    )
    output_df = add_baseline_rows(totals, "cnt", baseline).repartition(files)
    text.write_lines(output_df, render_pair("city_id", "cnt"), target, replace=replace)
    return spark.read.text(target).toDF("line")


def create_view(
    spark: SparkSession, input_dir: str, name: str, *, strict: bool = False
) -> None:
    """Register accepted lines as temp view `name`, with the four raw fields and `line_order`.

    In `strict` mode a rejected line fails any query that reads the view.
    """
    records = text.parse_tsv(text.read_lines(spark, input_dir), FIELDS, strict=strict)
    line_order = text.line_sort_key().alias("line_order")
    records.filter(~F.col("is_short")).select(
        *FIELDS, line_order
    ).createOrReplaceTempView(name)


def city_totals_in_sql(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Compute each city's `total` in SQL over the `activity` view, which stays registered.

    The aggregation state holds every user in a group, so skewed cities are sharded by user.
    """
    create_view(spark, input_dir, "activity", strict=strict)
    with_shard(
        spark.table("activity"), ["city_id"], ["user_id"]
    ).createOrReplaceTempView("sharded")
    sum_latest = register_sum_latest(spark, "sum_once_per_user", order_type="string")
    sum_latest.create_partial_view(
        "city_partials", "SELECT city_id, shard, user_id, cnt, line_order FROM sharded"
    )
    return spark.sql("""SELECT city_id, sum(shard_total) AS total
           FROM (SELECT city_id, sum_once_per_user(partial) AS shard_total
                 FROM city_partials GROUP BY city_id, shard)
           GROUP BY city_id""")


def ingest(
    spark: SparkSession,
    input_dir: str,
    target: str,
    *,
    keep_lines: bool = False,
    replace: bool = False,
) -> None:
    """Ingest the files as typed records and quarantined lines, with file name and line position.

    A single write produces the `outcome=accepted` and `outcome=rejected` partitions of `target`,
    so both always come from the same run. Rerunning on the same files is a no-op. The raw text of
    accepted lines is stored only if `keep_lines` is set.
    """

    def build_records() -> DataFrame:
        is_short = F.col("is_short")
        return parse_activity(
            text.with_line_positions(text.read_lines(spark, input_dir))
        ).select(
            "file_name",
            "line_pos",
            *FIELDS,
            F.when(is_short | keep_lines, F.col("line")).alias("line"),
            F.when(is_short, "rejected").otherwise("accepted").alias("outcome"),
        )

    provenance = {"files": fingerprint(spark, input_dir)} | (
        {"lines": "all"} if keep_lines else {}
    )
    with text.pin_split_size(spark):
        write_once(
            spark,
            build_records,
            target,
            provenance,
            partition_by=["outcome"],
            replace=replace,
        )


def read_ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the full output of `ingest`, one row per line with its `outcome`."""
    return spark.read.schema(_INGESTED_SCHEMA).parquet(target)


def read_ingested(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """Read the output of `ingest`, split into accepted records and rejected lines."""
    stored = read_ingested_lines(spark, target)
    accepted = stored.filter(F.col("outcome") == "accepted").select(
        "file_name", "line_pos", *FIELDS
    )
    rejected = stored.filter(F.col("outcome") == "rejected").select(
        "file_name", "line_pos", "line"
    )
    return accepted, rejected


def validate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return data quality metrics per file, including whether and where strict mode would fail."""
    is_short = F.col("is_short")
    lines = text.read_lines(spark, input_dir)
    split_stats = text.summarize_splits(
        parse_activity(lines),
        F.count_if(is_short).alias("short_lines"),
        F.count_if("is_long").alias("long_lines"),
        F.count_if(~is_short & F.col("cnt").isNull()).alias("bad_counts"),
        F.min(F.when(is_short, F.col("line_order"))).alias("first_short"),
    )
    count_columns = ("line_count", "short_lines", "long_lines", "bad_counts")
    # Empty files have no splits, so they only appear in Spark's input file listing.
    file_names = [(unquote(path.rpartition("/")[2]),) for path in lines.inputFiles()]
    input_files = inline_table(spark, file_names, "file_name string")
    per_file = split_stats.unionByName(input_files, allowMissingColumns=True).groupBy(
        "file_name"
    )
    file_stats = per_file.agg(
        *(sum_or_zero(name).alias(name) for name in count_columns),
        F.min(F.col("first_short") + F.col("position_shift")).alias("first_short_pos"),
    )
    with text.pin_split_size(spark):
        return materialize(file_stats.withColumn("accepted", F.col("short_lines") == 0))
