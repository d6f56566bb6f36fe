"""A store of ingested activity files that supports incremental corrections to city totals.

Ingested lines are immutable. Each correction (withdrawing files or recovering quarantined lines)
is first appended to a log as one batch. The totals are then updated with the delta for the
affected users only. Both steps are atomic, so an interrupted or repeated job performs only the
remaining work.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.columns import sum_or_zero
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.latest import group_for_sort_aggregate, sum_latest_per_key
from tallyfold.plans import activity_files
from tallyfold.session import materialize
from tallyfold.sources.batches import BatchTable

_POSITION_COLUMNS = ["file_name", "line_pos"]
_USER_KEYS = ["city_id", "user_id"]
_RECORD_COLUMNS = [*_POSITION_COLUMNS, *activity_files.FIELDS]
# A recovered line is logged as a full record, a withdrawn file as a name with a null `line_pos`.
_CORRECTION_SCHEMA = "file_name string, line_pos bigint, city_id string, school_id string, user_id string, cnt int"


def commas_to_tabs(line: Column) -> Column:
    """Repair a comma-delimited line by replacing its commas with tabs."""
    return F.translate(line, ",", "\t")


class ActivityStore:
    """Single-writer store of records, quarantine and deduplicated city totals under `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._lines_folder = f"{base_dir}/lines"
        self._log = BatchTable(spark, f"{base_dir}/corrections", _CORRECTION_SCHEMA)
        self._totals = BatchTable(
            spark,
            f"{base_dir}/totals",
            "city_id string, users bigint, total bigint",
            combine=lambda df: df.groupBy("city_id").sum().toDF(*df.columns),
        )

    def load(self, input_dir: str) -> None:
        """Ingest the text files in `input_dir`. No other method reads or changes that directory."""
        activity_files.ingest(
            self._spark, input_dir, self._lines_folder, keep_lines=True
        )
        self._catch_up()

    def totals(self) -> DataFrame:
        """Return the stored `users` and `total` for each city."""
        return self._totals.read().filter("users > 0")

    def quarantine(self) -> DataFrame:
        """Return the unrecovered rejected lines with their raw text, file name and position."""
        _, rejected = activity_files.read_ingested(self._spark, self._lines_folder)
        return rejected.join(self._log.read(), _POSITION_COLUMNS, "anti")

    def withdrawn_files(self) -> DataFrame:
        return _get_withdrawn_files(self._log.read())

    def resent_files(self) -> DataFrame:
        """Return files whose lines, including rejected ones, all appear in earlier files."""
        lines = activity_files.read_ingested_lines(self._spark, self._lines_folder)
        first_seen = group_for_sort_aggregate(lines, ["line"]).agg(
            F.min("file_name").alias("file_name")
        )
        files = lines.select("file_name").distinct()
        return files.join(
            first_seen.select("file_name").distinct(), "file_name", "anti"
        )

    def withdraw(self, files: DataFrame) -> None:
        """Update the totals as if the files listed in `file_name` had never been ingested."""
        self._correct(files.select("file_name").subtract(self.withdrawn_files()))

    def replay(self, repair: Callable[[Column], Column]) -> None:
        """Recover the quarantined lines that parse after `repair`, at their original positions."""
        repaired = self.quarantine().withColumn("line", repair(F.col("line")))
        self._correct(
            activity_files.parse_activity(repaired)
            .filter("NOT is_short")
            .select(*_RECORD_COLUMNS)
        )

    def changes(self) -> DataFrame:
        """Summarize the effect of all corrections on each city since the initial load.

        `total_before` is the initial total and `total_after` the stored one. `restored_users`
        counts users whose latest count changed, and `recovered_lines` counts replayed lines.
        """
        log = self._log.read()
        records = _with_counting_flag(self._records(log), log)

        def get_latest_count(flag_col: str) -> Column:
            return F.zeroifnull(
                F.max(F.when(F.col(flag_col), F.struct(*_POSITION_COLUMNS, "cnt")))[
                    "cnt"
                ]
            )

        per_user = group_for_sort_aggregate(records, _USER_KEYS).agg(
            get_latest_count("loaded").alias("before"),
            get_latest_count("counting").alias("after"),
            F.count_if(~F.col("loaded")).alias("recovered"),
        )
        per_city = per_user.groupBy("city_id").agg(
            sum_or_zero("before").alias("total_before"),
            F.count_if(F.col("before") != F.col("after")).alias("restored_users"),
            sum_or_zero("recovered").alias("recovered_lines"),
        )
        stored_totals = self.totals().select(
            "city_id", F.col("total").alias("total_after")
        )
        return per_city.join(stored_totals, "city_id", "left").fillna(
            {"total_after": 0}
        )

    def _correct(self, corrections: DataFrame) -> None:
        self._catch_up()
        corrections = materialize(corrections)
        if not corrections.isEmpty():
            self._log.add(corrections, self._totals.newest_batch() + 1)
            self._catch_up()

    def _catch_up(self) -> None:
        """Bring the totals up to date. Batch 0 is the initial load and batch N is correction N."""
        if self._totals.newest_batch() < 0:
            self._totals.add(_signed_city_totals(self._records(self._log.read()), 1), 0)
        batch_id = self._log.newest_batch()
        if batch_id <= self._totals.newest_batch():
            return
        applied, pending = self._log.read_around(batch_id)
        old_log = applied or pending.limit(0)
        new_log = self._log.read()
        withdrawn = self._records(new_log).join(
            broadcast_if_small(_get_withdrawn_files(pending)), "file_name"
        )
        user_keys = (
            withdrawn.select(*_USER_KEYS).union(pending.select(*_USER_KEYS)).distinct()
        )
        affected_users = broadcast_if_small(materialize(user_keys))

        def compute_delta(log: DataFrame, sign: int) -> DataFrame:
            records = self._records(log).join(affected_users, _USER_KEYS, "semi")
            return _signed_city_totals(
                _with_counting_flag(records, log).filter("counting"), sign
            )

        self._totals.upsert(
            compute_delta(new_log, 1).union(compute_delta(old_log, -1)), batch_id
        )

    def _records(self, log: DataFrame) -> DataFrame:
        """Union the ingested records, flagged as `loaded`, with those recovered in `log`."""
        accepted, _ = activity_files.read_ingested(self._spark, self._lines_folder)
        recovered = log.filter("line_pos IS NOT NULL").withColumn(
            "loaded", F.lit(False)
        )
        return accepted.withColumn("loaded", F.lit(True)).unionByName(recovered)


def _get_withdrawn_files(log: DataFrame) -> DataFrame:
    return log.filter("line_pos IS NULL").select("file_name")


def _with_counting_flag(records: DataFrame, log: DataFrame) -> DataFrame:
    withdrawn = broadcast_if_small(
        _get_withdrawn_files(log).withColumn("counting", F.lit(False))
    )
    return records.join(withdrawn, "file_name", "left").fillna({"counting": True})


def _signed_city_totals(records: DataFrame, sign: int) -> DataFrame:
    totals = sum_latest_per_key(
        records, ["city_id"], "user_id", "cnt", _POSITION_COLUMNS
    )
    return totals.selectExpr(
        "city_id", f"{sign} * keys AS users", f"{sign} * total AS total"
    )
