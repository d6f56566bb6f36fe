"""Connected components of similar pairs within buckets, without an all-pairs comparison.

A cluster of near-duplicates fills its buckets with redundant pairs. Each node is therefore first
compared with a single pivot, which merges most of such a cluster in linear time. Only pairs that
still span different components are then compared individually. The result is the same as comparing
all pairs in every bucket. Only DataFrame operations are used.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.scratch import Scratch
from tallyfold.llm.union_find import UnionFind
from tallyfold.operators.joins import broadcast_if_small

Similarity = Callable[[Column, Column], Column]

# Thresholds for switching from pivot rounds to pairwise comparison. Neither affects the result.
_SLOW_PROGRESS_RATIO = 0.75
_PAIRS_PER_MEMBER_THRESHOLD = 8
_MEMBER_COLUMNS = ("node", "root", "size", "max_partner")


class PairPrefilter(NamedTuple):
    """A cheap filter on candidate pairs that has no false negatives.

    `sketched` computes a `sketch` for each node, and `passes` compares two sketches.
    """

    sketched: Callable[[DataFrame], DataFrame]
    passes: Similarity


def link_buckets(
    scratch: Scratch,
    members: DataFrame,
    nodes: DataFrame,
    is_similar: Similarity,
    prefilter: PairPrefilter | None = None,
    expand: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    direct_pairs: DataFrame | None = None,
) -> UnionFind:
    """Merge nodes that share a bucket and satisfy `is_similar` into connected components.

    `members` has one row per `bucket` and `node`. Two members are candidates only if the `size` of
    each is at most the `max_partner` of the other. A bucket's first pivot is the member with the
    highest `appeal`, and its second is the smallest member. `nodes` has one row per `node`, and
    `is_similar` receives two of these rows as structs. `prefilter` prunes pairs that cannot match
    during candidate generation. If nodes are shuffled in a compact encoding, `expand` decodes the
    joined `a` and `b` before they are compared.

    A two-member bucket needs no pivot. Instead of listing it in `members`, it can be passed as a
    row of the materialized `direct_pairs`, with nodes `one` < `other`. These pairs are compared
    once, unless the pivot rounds have already connected them.
    """
    components = UnionFind(scratch)
    unresolved, compared_pairs = components.find(members), None
    direct_member_count = 0 if direct_pairs is None else 2 * direct_pairs.count()

    def exclude_compared(pairs: DataFrame) -> DataFrame:
        if compared_pairs is None:
            return pairs
        return pairs.join(broadcast_if_small(compared_pairs), ["one", "other"], "anti")

    def compare_and_merge(pairs: DataFrame) -> DataFrame:
        pairs = scratch.store(pairs.select("one", "other"))
        if pairs.count():
            edges = expand(with_both_nodes(pairs, nodes)).filter(
                is_similar(F.col("a"), F.col("b"))
            )
            components.union(edges.select("one", "other"))
        return pairs if compared_pairs is None else compared_pairs.union(pairs)

    prev_pair_count = math.inf
    for iteration, score_sql in enumerate(chain(["appeal", "-size"], repeat("0"))):
        pivot_score = F.expr(score_sql) + F.xxhash64("node", F.lit(iteration)) / 2.0**64
        compared_pairs = compare_and_merge(
            _best_pair_per_node(
                exclude_compared(_pivot_pairs(scratch, unresolved, pivot_score))
            )
        )
        unresolved = _filter_multi_component_buckets(
            scratch, components.find(unresolved)
        )
        row_count, pair_count = unresolved.agg(F.count("*"), F.sum("outsiders")).first()
        if not row_count:
            break
        has_few_pairs = pair_count <= _PAIRS_PER_MEMBER_THRESHOLD * (
            row_count + direct_member_count
        )
        if has_few_pairs or pair_count > _SLOW_PROGRESS_RATIO * prev_pair_count:
            break
        prev_pair_count = pair_count
    remaining = (
        [_cross_component_pairs(scratch, unresolved, nodes, prefilter)]
        if row_count
        else []
    )
    if direct_pairs is not None:
        remaining.append(components.apart(direct_pairs))
    if remaining:
        compare_and_merge(
            exclude_compared(reduce(DataFrame.union, remaining).distinct())
        )
    return components


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Pair size-compatible members `a` and `b` that share a bucket and satisfy `condition`.

    Their node ids are added as `one` < `other`.
    """
    sizes_compatible = F.expr("a.size <= b.max_partner AND b.size <= a.max_partner")
    pairs = left.alias("a").join(
        right.alias("b"), F.expr("a.bucket = b.bucket") & condition & sizes_compatible
    )
    return pairs.withColumns(
        {"one": F.least("a.node", "b.node"), "other": F.greatest("a.node", "b.node")}
    )


def with_both_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the node rows for `one` and `other` onto materialized pairs as structs `a` and `b`."""
    joined = pairs
    for join_key, struct_name in (("one", "a"), ("other", "b")):
        node_ids = broadcast_if_small(pairs.select(F.col(join_key).alias("node")))
        node_rows = nodes.join(node_ids, "node", "semi")
        joined = joined.join(
            node_rows.select(
                F.col("node").alias(join_key), F.struct("*").alias(struct_name)
            ),
            join_key,
        )
    return joined


def _pivot_pairs(
    scratch: Scratch, members: DataFrame, pivot_score: Column
) -> DataFrame:
    scored = members.withColumn("appeal", pivot_score)
    pivot_aggs = (
        F.max_by(name, "appeal").alias(name) for name in (*_MEMBER_COLUMNS, "appeal")
    )
    pivots = (
        scored.groupBy("bucket")
        .agg(*pivot_aggs, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    pairs = generate_candidate_pairs(
        scored, scratch.store(pivots), F.expr("a.root <> b.root")
    )
    return pairs.select("one", "other", "a.node", "b.appeal")


def _best_pair_per_node(pairs: DataFrame) -> DataFrame:
    endpoint_aggs = (F.max_by(name, "appeal").alias(name) for name in ("one", "other"))
    return pairs.groupBy("node").agg(*endpoint_aggs)


def _filter_multi_component_buckets(scratch: Scratch, members: DataFrame) -> DataFrame:
    """Return members that can still be merged, with their bucket's `main` root and counts."""
    component_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("members"), F.min("size").alias("least_size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("root", "members").alias("main"),
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
    )
    multi_component_buckets = broadcast_if_small(
        scratch.store(bucket_stats.filter("outsiders > 0"))
    )
    candidates = members.select("bucket", *_MEMBER_COLUMNS).join(
        multi_component_buckets, "bucket"
    )
    return scratch.store(candidates.filter("least_size <= max_partner"))


def _cross_component_pairs(
    scratch: Scratch,
    members: DataFrame,
    nodes: DataFrame,
    prefilter: PairPrefilter | None,
) -> DataFrame:
    """Return cross-component candidates without generating pairs inside the main component."""
    condition = F.expr("b.root = b.main OR a.root < b.root")
    if prefilter:
        # Skip two-member buckets: computing two sketches costs as much as comparing the pair.
        needs_sketch = F.col("members") > 2
        nodes_to_sketch = nodes.join(
            broadcast_if_small(members.filter(needs_sketch)[["node"]]), "node", "semi"
        )
        sketches = prefilter.sketched(nodes_to_sketch).withColumnRenamed(
            "node", "sketched"
        )
        sketch_join_condition = needs_sketch & (F.col("node") == F.col("sketched"))
        members = scratch.store(members.join(sketches, sketch_join_condition, "left"))
        condition &= F.col("a.sketch").isNull() | prefilter.passes(
            F.col("a.sketch"), F.col("b.sketch")
        )
    pairs = generate_candidate_pairs(members.filter("root <> main"), members, condition)
    return pairs.select("one", "other")
