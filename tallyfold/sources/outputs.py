"""Batch output writers that publish atomically and never delete existing data."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.dealing import repartition_round_robin
from tallyfold.sources.folders import Folder

_LINEAGE_FILE = "_made_from.json"
_log = logging.getLogger(__name__)


def require_publishable(spark: SparkSession, folder: str, *, replace: bool) -> None:
    """Fail fast with `FileExistsError` if `folder` exists and `replace` is false."""
    if not replace and Folder(spark, folder).exists():
        raise FileExistsError(
            f"{folder} already exists; choose another or ask to replace it"
        )


@contextmanager
def publishing(
    spark: SparkSession, folder: str, *, replace: bool = False
) -> Iterator[Folder]:
    """Yield a hidden staging directory and rename it to `folder` if the block succeeds.

    An existing `folder` is an error unless `replace` is set. In that case it stays readable until
    staging is complete, and is then kept as a backup in a hidden sibling directory.
    """
    require_publishable(spark, folder, replace=replace)
    target = Folder(spark, folder)
    staging = target.hidden_sibling("draft")
    yield staging
    if replace and target.exists():
        backup = target.hidden_sibling("replaced")
        target.move_to(backup)
        _log.info("what %s held before is now in %s", folder, backup.path)
    staging.move_to(target)


def write_table(
    df: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Publish `df` as a Parquet table and read it back."""
    with publishing(df.sparkSession, folder, replace=replace) as staging:
        df.write.partitionBy(*partition_by).parquet(staging.path)
    return _read_back(df, folder)


def write_once(
    spark: SparkSession,
    build_fn: Callable[[], DataFrame],
    folder: str,
    lineage: Mapping[str, object],
    *,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Idempotently publish the table returned by `build_fn`, so that a job can be restarted.

    `lineage` describes the job's inputs and parameters and is stored with the table. If the
    existing table has the same lineage, both the build and the write are skipped.
    """
    target = Folder(spark, folder)
    lineage_json = json.dumps(lineage, sort_keys=True, default=str)
    if target.has(_LINEAGE_FILE) and target.read_note(_LINEAGE_FILE) == lineage_json:
        return
    with publishing(spark, folder, replace=replace) as staging:
        build_fn().write.partitionBy(*partition_by).parquet(staging.path)
        staging.write_note(_LINEAGE_FILE, lineage_json)


def write_balanced_files(
    df: DataFrame, folder: str, num_files: int, *, replace: bool = False
) -> DataFrame:
    """Publish `df` split evenly across `num_files` files and read it back with a `file_no` column."""
    with publishing(df.sparkSession, folder, replace=replace) as staging:
        repartition_round_robin(df, num_files).write.option(
            "maxRecordsPerFile", 0
        ).parquet(staging.path)
    # Spark names output files "part-<number>-<id>".
    part_number = F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    )
    return _read_back(df, folder).withColumn("file_no", part_number.cast("int"))


def append_to_table(
    df: DataFrame, folder: str, *, partition_by: Sequence[str] = ()
) -> None:
    """Append `df` to a Parquet table. Concurrent writers are not supported.

    By default all appends share a staging directory, so a write would also commit files left by a
    killed job. A random attempt ID gives this write its own staging directory.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    writer.mode("append").partitionBy(*partition_by).parquet(folder)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of files under `path` without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    file_count, digest = files_df.agg(F.count("*"), digest_expr).first()
    return f"{file_count} files, digest {digest}"


def _read_back(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
