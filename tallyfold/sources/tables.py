"""Input table definitions and schemas, and a helper for building small inline tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.folders import Folder


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named `<name>.parquet` within a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, **options: object
    ) -> DataFrame:
        """Read the table as a stream, passing `options` to Spark's file source.

        The schema is validated if any files already exist.
        """
        if (
            Folder(spark, self.path(data_dir)).exists()
            and self.read(spark, data_dir).inputFiles()
        ):
            self.check(spark, data_dir)
        # Use a glob so the path can be a single file, which the streaming source otherwise rejects.
        glob_pattern = f"{data_dir.rstrip('/')}/{{{self.name}.parquet}}"
        reader = spark.readStream.options(**{**MAX_FILE_AGE_OPTIONS, **options})
        return reader.schema(self.schema).parquet(glob_pattern)

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise `SchemaMismatch` if any declared column is missing or has a different type."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')} but should be {expected_type}"
            for name, expected_type in self.read(spark, data_dir).dtypes
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")


# By default the file source silently skips files over a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

ACTIVITY_REPORTS = Table(
    "activity_reports",
    "report_id bigint, city_id string, school_id string, user_id string, cnt string, "
    "reported_at timestamp_ntz, received_at timestamp_ntz",
)
ACTIVITY_LINES = Table(
    "activity_lines", "file_name string, line_no bigint, line string"
)
PEOPLE = Table("people", "id bigint, name string, addr string, age int")
SALE_RECORDS = Table(
    "sale_records",
    "id bigint, name string, sales double, discount double, state string, sale_date string, "
    "booked_at timestamp_ntz",
)
DATE_RANGES = Table(
    "date_ranges",
    "range_id bigint, title string, start_at timestamp_ntz, end_at timestamp_ntz",
)
ALL_TABLES = (ACTIVITY_REPORTS, ACTIVITY_LINES, PEOPLE, SALE_RECORDS, DATE_RANGES)


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows with the given schema.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and needs
    no Python workers to read them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
