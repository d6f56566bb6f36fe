"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from itertools import count
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import make_scratch_path, session_settings

_WRITE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# These tables contain text and hashes, where dictionary encoding only adds overhead.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


class Scratch:
    """A new folder under `spark.checkpoint.dir` that lasts for one `with` block.

    Pass whatever must outlive the block through `tallyfold.session.materialize`.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._folder = make_scratch_path(spark, label)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back.

        Store an aggregate before joining it back to its input rows. Otherwise both sides share one
        shuffle, and Spark cannot split skewed partitions.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        with session_settings(self.spark, _WRITE_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_numbered(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add a unique row id and `store` the result, so the ids stay stable across retries."""
        return self.store(df.withColumn(id_col, F.monotonically_increasing_id()))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        scratch_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        scratch_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )
