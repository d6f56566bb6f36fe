"""Assemble the WARC records of each HTTP transaction into one nested row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.scratch import Scratch
from tallyfold.operators.skew import with_shard
from tallyfold.session import materialize

_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `part`, `response`, `requests` and `metadata`.

    `records` must have `record_id`, `record_type` and the array `concurrent_to`. All input columns
    are nested in the output regardless of name, so drop large ones first if you do not need them.

    Each response, revisit or resource record defines a capture and supplies its id. A request or
    metadata record belongs to that capture if either record references the other as concurrent,
    or transitively if it references a record that belongs to it. Records may be in any file and
    any order. A record linked to several captures is assigned to the one fewest hops away, with
    ties broken by smallest id. Orphan records form captures with a null `response`, keyed by the
    smallest id they reference, or by their own id if they reference none.

    Records are deduplicated by id, and those with a null id are treated as distinct. Other record
    types are dropped, and an empty table yields no rows. `part` is 0 unless a capture has more than
    about `spark.tallyfold.hotKeyRows` records, in which case it is split across several rows.
    """
    filtered = records.filter(
        F.col("record_type").isin(*_RESPONSE_RECORD_TYPES, *_AUXILIARY_RECORD_TYPES)
    )
    surrogate_id = F.format_string("<unnamed:%d>", F.monotonically_increasing_id())
    with Scratch(records.sparkSession, "captures") as scratch:
        staged = scratch.store(
            filtered.select(
                F.coalesce("record_id", surrogate_id).alias("id"),
                F.col("record_type").isin(*_RESPONSE_RECORD_TYPES).alias("is_answer"),
                F.struct("*").alias("record"),
            )
        )
        owner_id = F.coalesce("owner", F.array_min("record.concurrent_to"), "id")
        capture_id = F.when(F.col("is_answer"), F.col("id")).otherwise(owner_id)
        assigned = materialize(
            staged.dropDuplicates(["id"])
            .join(_resolve_owners(scratch, staged), "id", "left")
            .select("id", capture_id.alias("capture_id"), "record")
        )

    def get_records_by_type(*types: str) -> Column:
        matches = F.filter(
            "members", lambda member: member["record"]["record_type"].isin(*types)
        )
        return F.array_sort(
            matches, lambda a, b: F.when(a["id"] < b["id"], -1).otherwise(1)
        )["record"]

    return (
        with_shard(assigned, ["capture_id"], ["id"])
        .groupBy("capture_id", F.col("shard").alias("part"))
        .agg(F.collect_list(F.struct("id", "record")).alias("members"))
        .select(
            "capture_id",
            "part",
            F.get(get_records_by_type(*_RESPONSE_RECORD_TYPES), 0).alias("response"),
            get_records_by_type("request").alias("requests"),
            get_records_by_type("metadata").alias("metadata"),
        )
    )


def _resolve_owners(scratch: Scratch, records: DataFrame) -> DataFrame:
    """Find the `owner` of each record linked to a response, by breadth-first search on ids only.

    Each iteration advances one hop and drops the edges of resolved records, so cycles terminate.
    """
    edges = records.select(
        "id", "is_answer", F.explode("record.concurrent_to").alias("named")
    )
    unresolved_edges = edges.filter("NOT is_answer").select("id", "named")
    response_ids = records.filter("is_answer").selectExpr("id AS named")
    direct_owners = (
        unresolved_edges.join(response_ids, "named", "semi")
        .selectExpr("id", "named AS owner")
        .union(edges.filter("is_answer").select("named", "id"))
    )

    def select_min_owner(candidates: DataFrame) -> DataFrame:
        return scratch.store(
            candidates.groupBy("id").agg(F.min("owner").alias("owner"))
        )

    owners = frontier = select_min_owner(direct_owners)
    while True:
        unresolved_edges = scratch.store(unresolved_edges.join(frontier, "id", "anti"))
        frontier = select_min_owner(
            unresolved_edges.join(frontier.toDF("named", "owner"), "named")
        )
        if frontier.isEmpty():
            return owners
        owners = owners.union(frontier)
