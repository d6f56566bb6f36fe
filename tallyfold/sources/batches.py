"""A Parquet table that commits numbered batches atomically."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfold.sources.folders import Folder
from tallyfold.sources.tables import inline_table

_PART_NAME = re.compile(r"batches-(\d+)-(\d+)-\w+")
# Compaction stops at a part larger than this multiple of the total size of all newer parts.
_SIZE_RATIO = 2


class _Part(NamedTuple):
    first: int
    last: int
    name: str


class BatchTable:
    """A table stored as one subdirectory (part) per batch or compacted range of batches.

    `combine` merges rows from any set of batches, for example by keeping the latest row or summing
    per key. By default all rows are kept. Rows are sorted by `cluster_by` within each file to
    enable data skipping on that column.

    A part is committed once its `_SUCCESS` marker exists and is immutable afterwards, so a job can
    safely be interrupted at any point. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._combine = combine or (lambda df: df)
        self._cluster_by = cluster_by

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._parts()
        return self._combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_around(self, batch_id: int) -> tuple[DataFrame | None, DataFrame]:
        """Return the uncombined rows of all previous batches (or None) and the rows of `batch_id`.

        `batch_id` must be the latest batch and must not have been compacted yet.
        """
        previous_paths, batch_path = self._paths_around(batch_id)
        return self._read(previous_paths) if previous_paths else None, self._read(
            [batch_path]
        )

    def has(self, batch_id: int) -> bool:
        """Return whether `batch_id` is already committed. Only the latest batch may be replayed."""
        latest_batch_id = self.newest_batch()
        if batch_id < latest_batch_id:
            raise ValueError(
                f"{self._folder.path} is at batch {latest_batch_id} but was given batch {batch_id}; "
                "the table and the checkpoint of its stream do not belong together"
            )
        return batch_id == latest_batch_id

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` as `batch_id`, unless that batch is already committed."""
        if not self.has(batch_id):
            self._write(df, batch_id, batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with `df`, unless `batch_id` is already committed."""
        if not self.has(batch_id):
            self._write(df, 0, batch_id)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Add `df` and compact in a single write. `batch_id` defaults to the next ID."""
        batch_id = self.newest_batch() + 1 if batch_id is None else batch_id
        if self.has(batch_id):
            return
        if parts_to_compact := self._due_for_merging():
            self._write(
                self._scan(parts_to_compact).unionByName(df),
                parts_to_compact[0].first,
                batch_id,
            )
        else:
            self._write(df, batch_id, batch_id)

    def compact(self) -> None:
        """Compact the newest parts, stopping at one over `_SIZE_RATIO` times their total size.

        This prevents small batches from rewriting a large table and keeps the number of parts
        roughly logarithmic in the number of batches.
        """
        if parts_to_compact := self._due_for_merging():
            self._write(
                self._scan(parts_to_compact),
                parts_to_compact[0].first,
                parts_to_compact[-1].last,
            )

    def unused_folders(self) -> list[str]:
        """List the paths of superseded or incomplete parts for a retention job to delete."""
        parts = self._parts()
        latest_batch_id = parts[-1].last if parts else -1
        unused = (
            part
            for part in self._attempts()
            if part not in parts and part.last < latest_batch_id
        )
        return [f"{self._folder.path}/{part.name}" for part in unused]

    def newest_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((part.last for part in self._parts()), default=-1)

    def _due_for_merging(self) -> list[_Part]:
        candidates, total_bytes = [], 0
        for part in reversed(self._parts()):
            part_bytes = self._folder.child(part.name).size()
            if candidates and part_bytes > _SIZE_RATIO * total_bytes:
                break
            candidates.insert(0, part)
            total_bytes += part_bytes
        return candidates if len(candidates) > 1 else []

    def _attempts(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME.fullmatch, self._folder.names()))
        return [_Part(int(match[1]), int(match[2]), match[0]) for match in matches]

    def _parts(self) -> list[_Part]:
        """Return the fewest committed parts that cover every batch exactly once, oldest first."""
        parts = []
        for part in sorted(self._attempts(), key=lambda part: (-part.last, part.first)):
            is_needed = not parts or part.last < parts[-1].first
            if is_needed and self._folder.has(f"{part.name}/_SUCCESS"):
                parts.append(part)
        return parts[::-1]

    def _paths_around(self, batch_id: int) -> tuple[list[str], str]:
        *previous_parts, latest_part = self._parts()
        if (latest_part.first, latest_part.last) != (batch_id, batch_id):
            raise ValueError(
                f"batch {batch_id} is not the newest part of {self._folder.path}"
            )
        return [self._path(part) for part in previous_parts], self._path(latest_part)

    def _path(self, part: _Part) -> str:
        return f"{self._folder.path}/{part.name}"

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self._read([self._path(part) for part in parts])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return inline_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _new_path(self, first_id: int, last_id: int) -> str:
        return f"{self._folder.path}/batches-{first_id:08d}-{last_id:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> None:
        df = self._combine(df)
        if self._cluster_by:
            # Compacted parts are long-lived, so range partitioning their files is worth the shuffle.
            partitioned_df = (
                df.repartitionByRange(self._cluster_by) if first_id < last_id else df
            )
            df = partitioned_df.sortWithinPartitions(self._cluster_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._new_path(first_id, last_id))


class PeriodTables:
    """A table partitioned by `period`, with one `BatchTable` per partition from `table_factory`.

    `read_around` and `compact` only access the partitions of the most recently added batch. Other
    partitions are not listed, so inactive periods add no overhead but can still accept late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column,
        table_factory: Callable[[str], BatchTable],
    ) -> None:
        self._folder = Folder(spark, path)
        self._period = period
        self._table_at = table_factory
        self._any_table = table_factory(path)
        if self._any_table.newest_batch() >= 0:
            raise ValueError(
                f"{path} is not stored by period; start again in a new folder"
            )
        self._touched: list[BatchTable] = []

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Stage all partitions in one job, then move each into its table unless already committed."""
        staging = self._folder.hidden_sibling("draft")
        batch_df = self._any_table._combine(df).withColumn("period", self._period)
        sort_cols = filter(None, ["period", self._any_table._cluster_by])
        batch_df.sortWithinPartitions(*sort_cols).write.partitionBy("period").parquet(
            staging.path
        )

        partition_names = [
            name for name in staging.names() if name.startswith("period=")
        ]
        self._touched = [
            self._table_at(f"{self._folder.path}/{name}") for name in partition_names
        ]
        for name, table in zip(partition_names, self._touched):
            if not table.has(batch_id):
                staged_partition = staging.child(name)
                staged_partition.write_note("_SUCCESS", "")
                staged_partition.move_to(
                    Folder(staging.spark, table._new_path(batch_id, batch_id))
                )

    def read_around(self, batch_id: int) -> tuple[DataFrame | None, DataFrame]:
        paths_per_table = [table._paths_around(batch_id) for table in self._touched]
        previous_paths = [path for paths, _ in paths_per_table for path in paths]
        batch_df = self._any_table._read([path for _, path in paths_per_table])
        return (
            self._any_table._read(previous_paths) if previous_paths else None
        ), batch_df

    def compact(self) -> None:
        for table in self._touched:
            table.compact()
