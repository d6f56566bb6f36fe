"""Restartable pipeline that runs the three people jobs and the sales growth job."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.periods import DateRange
from tallyfold.functions.registry import filter_by_text
from tallyfold.plans.growth import total_growth
from tallyfold.plans.people import DEFAULT_NAME_LENGTH, enrich, long_names
from tallyfold.sources.outputs import fingerprint, write_once
from tallyfold.sources.tables import PEOPLE, SALE_RECORDS

_log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    period: DateRange,
    threshold: int = DEFAULT_NAME_LENGTH,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the four outputs to `output_dir` and return their persisted row and column counts.

    Both inputs are validated before anything is written, and all schemas are logged. Restarting an
    interrupted run computes only the missing outputs.
    """
    fingerprints = {}
    for table in (PEOPLE, SALE_RECORDS):
        table.check(spark, data_dir)
        fingerprints[table] = fingerprint(spark, table.path(data_dir))
        _log.info("input %s: %s", table.name, table.schema)

    people = PEOPLE.read(spark, data_dir)
    sales = SALE_RECORDS.read(spark, data_dir)
    people_lineage = {"people": fingerprints[PEOPLE], "threshold": threshold}
    sales_lineage = {
        "sales": fingerprints[SALE_RECORDS],
        "start": period.start,
        "end": period.end,
    }
    condition = f"longer_than(name, {threshold:d})"

    def write_output(name: str, df: DataFrame, lineage: dict[str, object]) -> DataFrame:
        write_once(spark, lambda: df, f"{output_dir}/{name}", lineage, replace=replace)
        written_df = spark.read.parquet(f"{output_dir}/{name}")
        _log.info("output %s: %s", name, ", ".join(map(" ".join, written_df.dtypes)))
        return written_df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.lit(len(written_df.columns)).alias("column_count"),
        )

    output_stats = [
        write_output("people_enrichment", enrich(people, threshold), people_lineage),
        write_output(
            "people_long_names_sql", long_names(people, threshold), people_lineage
        ),
        write_output(
            "people_filter_expression",
            filter_by_text(people, condition),
            people_lineage,
        ),
        write_output("sales_year_on_year", total_growth(sales, period), sales_lineage),
    ]
    return reduce(DataFrame.union, output_stats)
