"""Test round-robin distribution of rows across a small number of partitions or files."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyfold.operators.dealing import repartition_round_robin
from tallyfold.queries.layout import rebalance
from tallyfold.session import materialize, session_settings
from tallyfold.sources.tables import ACTIVITY_REPORTS
from tests.support import to_multiset, measure_shuffle_bytes

NESTED_EXPRESSIONS = (
    "array(id, NULL)",
    "map('a', array(id))",
    "struct(id, map(id, 'b') AS inner)",
    "parse_json('[1, null]')",
)


def test_rebalance_write_shuffles_fewer_bytes_than_repartition(
    spark, busy_feed_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    shuffle_bytes = []

    def measure_then_write(writer, path):
        shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_then_write)
    written_df = rebalance(spark, busy_feed_dir)
    assert to_multiset(written_df.groupBy("file_no").count()) == to_multiset(
        [(0, 50_000), (1, 50_000)]
    )
    reports_df = ACTIVITY_REPORTS.read(spark, busy_feed_dir).select(
        written_df.columns[:-1]
    )
    assert (
        0 < sum(shuffle_bytes) < 0.4 * measure_shuffle_bytes(reports_df.repartition(2))
    )


@pytest.mark.parametrize("nested", [(), NESTED_EXPRESSIONS])
def test_round_robin_preserves_values_and_data_types(spark, like_a_cluster, nested):
    expressions = (
        "id % 2 = 0",
        "tinyint(id)",
        "double('NaN')",
        "cast(id / 7 AS decimal(30, 9))",
        "concat('漢😀', id)",
        "unhex('ff00')",
        "string(unhex('ff41'))",
        "date'2015-10-18'",
        "timestamp'2015-10-18 01:02:03.456789'",
        "timestamp_ntz'2015-10-18 00:30:00'",
        "make_dt_interval(int(id))",
        *nested,
    )
    columns = (
        f"if(id % 5 > 0, {expr}, NULL) AS c{n}" for n, expr in enumerate(expressions)
    )
    input_df = spark.range(40, numPartitions=2).selectExpr("id", *columns)

    def collect_hex_rows(df):
        return to_multiset(df.select(F.hex(F.struct("*").cast("string"))))

    result_df = repartition_round_robin(input_df, 3)
    assert result_df.dtypes == input_df.dtypes and collect_hex_rows(
        result_df
    ) == collect_hex_rows(input_df)


def test_partitions_are_balanced_across_batches_and_independent_of_input_order(spark):
    input_df = spark.range(4001, numPartitions=1).withColumn(
        "wide", F.expr("rpad(id, 10000, 'x')")
    )

    def get_partition_assignments(df):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
        ):
            return dict(
                repartition_round_robin(df, 7)
                .select("id", F.spark_partition_id())
                .collect()
            )

    assignments = get_partition_assignments(input_df)
    assert sorted(to_multiset(assignments.values()).values()) == [571] * 3 + [572] * 4
    assert (
        get_partition_assignments(
            materialize(input_df.sortWithinPartitions(F.hash("id")))
        )
        == assignments
    )


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_partitions(spark, rows):
    assert to_multiset(repartition_round_robin(spark.range(rows), 5)) == to_multiset(
        spark.range(rows)
    )
