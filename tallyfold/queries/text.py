"""Queries that parse and write lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import render_row
from tallyfold.plans.activity_files import FIELDS, parse_activity
from tallyfold.queries import duckdb_sql as sql
from tallyfold.session import make_scratch_path
from tallyfold.sources import text
from tallyfold.sources.tables import ACTIVITY_LINES

PARSE_TSV_SQL = f"""
SELECT fields[1] AS city_id, fields[2] AS school_id, fields[3] AS user_id, fields[4] AS cnt
FROM {sql.SPLIT_LINES} WHERE len(fields) >= 4"""


def parse_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived activity lines into four string columns, dropping lines with too few fields."""
    parsed_df = text.parse_tsv(ACTIVITY_LINES.read(spark, data_dir), FIELDS)
    return parsed_df.filter(~F.col("is_short")).select(*FIELDS)


SINK_TEXT_SQL = f"""
SELECT '[' || concat_ws(',', city_id, school_id, user_id, coalesce(cnt::VARCHAR, 'null')) || ']'
    AS line
FROM {sql.ACCEPTED_LINES}"""


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived activity records to text files and read the formatted lines back."""
    records_df = parse_activity(ACTIVITY_LINES.read(spark, data_dir)).filter(
        ~F.col("is_short")
    )
    output_dir = make_scratch_path(spark, "printed-records")
    text.write_lines(records_df, render_row(*FIELDS), output_dir)
    return text.read_lines(spark, output_dir).select("line")
