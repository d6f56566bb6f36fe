"""Incrementally maintained aggregates over the latest row per key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.latest import latest_per_key
from tallyfold.session import session_settings
from tallyfold.sources.batches import BatchTable, PeriodTables

# Parquet uses an IN list for page skipping only up to this length, and evaluates it recursively.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_PUSHDOWN_KEYS = 500


class LatestTotals:
    """Maintain each group's key count (`members`) and sums of the keys' latest integer `measures`.

    Two tables are stored under `folder`: `latest`, with each key's latest row by `order_by`, and
    `totals`. A batch writes only its own keys and the deltas for their groups, so a key may also
    move between groups. Rows may be out of order or duplicated, and never expire.

    A batch also scans only part of `latest`. The table is clustered by key hash, so the keys of a
    small batch fall in few pages. Alternatively, `narrow_key` sets the leading sort column. It must
    be a non-null key column that spans a narrow range in a batch of any size, such as a date.
    `period` is an expression over the keys that partitions the table, so that periods a batch does
    not affect are neither read nor compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        *,
        keys: Sequence[str],
        order_by: Sequence[str],
        group_by: Sequence[str],
        measures: Sequence[str],
        narrow_key: str | None = None,
        period: Column | None = None,
    ) -> None:
        self._keys = keys
        self._order_by = order_by
        self._narrow_key = narrow_key
        self._group_by = group_by
        self._measures = measures
        self._row_schema = StructType.fromDDL(schema)
        sum_fields = [StructField(name, LongType()) for name in ("members", *measures)]
        totals_schema = StructType(
            [*(self._row_schema[name] for name in group_by), *sum_fields]
        )
        make_table = partial(
            BatchTable,
            spark,
            schema=f"{schema}, key_hash bigint",
            combine=self._last_rows,
            cluster_by=narrow_key or "key_hash",
        )
        path = f"{folder}/latest"
        self.latest = (
            make_table(path)
            if period is None
            else PeriodTables(spark, path, period, make_table)
        )
        self.totals = BatchTable(spark, f"{folder}/totals", totals_schema, self._summed)

    def read(self) -> DataFrame:
        """Read the totals of all non-empty groups."""
        return self.totals.read().filter(F.col("members") > 0)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently. A retry after a failure runs only the unfinished steps."""
        if self.totals.has(batch_id):
            return
        self.latest.add(batch_df.select(*self._row_schema.names), batch_id)
        deltas = self._changes(*self.latest.read_around(batch_id))
        with session_settings(
            deltas.sparkSession, {_IN_FILTER_THRESHOLD_SETTING: _MAX_PUSHDOWN_KEYS}
        ):
            self.totals.upsert(deltas, batch_id)
        self.latest.compact()

    def _changes(self, existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        """Return deltas that add each incoming key's latest row and retract its previous one."""
        if existing is None:
            return self._signed(incoming, 1)
        before = self._last_rows(self._touched(existing, incoming))
        after = self._last_rows(before.unionByName(incoming))
        return self._signed(after, 1).union(self._signed(before, -1))

    def _touched(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the existing rows that match the incoming keys.

        Joining on the key hash lets even a large batch be broadcast, which avoids shuffling the
        existing rows. Hash collisions are harmless because their deltas cancel out.
        """
        if self._narrow_key:
            min_key, max_key = incoming.agg(
                F.min(self._narrow_key), F.max(self._narrow_key)
            ).first()
            existing = existing.filter(
                F.col(self._narrow_key).between(min_key, max_key)
            )
        elif (
            len(hash_rows := incoming.select("key_hash").take(_MAX_PUSHDOWN_KEYS + 1))
            <= _MAX_PUSHDOWN_KEYS
        ):
            # Rows written by earlier versions have a null `key_hash`.
            hash_filter = F.col("key_hash").isin([row.key_hash for row in hash_rows])
            existing = existing.filter(hash_filter | F.col("key_hash").isNull())
        key_hash = F.xxhash64(*self._keys)
        hashes = broadcast_if_small(incoming.select(key_hash.alias("arrived_hash")))
        return existing.join(hashes, key_hash == F.col("arrived_hash"), "left_semi")

    def _last_rows(self, df: DataFrame) -> DataFrame:
        latest = latest_per_key(df.drop("key_hash"), self._keys, self._order_by)
        return latest.withColumn("key_hash", F.xxhash64(*self._keys))

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        weight = F.lit(sign).cast("bigint")
        amounts = (
            (F.coalesce(name, F.lit(0)) * weight).alias(name) for name in self._measures
        )
        return df.select(*self._group_by, weight.alias("members"), *amounts)

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("members", *self._measures))
        return df.groupBy(*self._group_by).agg(*sums)
