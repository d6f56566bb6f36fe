import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tallyfold.llm import linking
from tallyfold.llm.scratch import Scratch
from tallyfold.llm.union_find import UnionFind
from tallyfold.sources.tables import inline_table
from tests.support import to_multiset


def test_union_find_merges_long_chains_across_batches(spark, like_a_cluster):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (70, 71), (71, 70), (72, 72)]
    with Scratch(spark, "test") as scratch:
        union_find = UnionFind(scratch)
        for batch in (edges[::2], edges[1::2], []):
            union_find.union(inline_table(spark, batch, "one bigint, other bigint"))
        roots = to_multiset(union_find.find(spark.range(73).toDF("node")))
    assert roots == to_multiset(
        (n, 0 if n < 60 else 70 if n == 71 else n) for n in range(73)
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    comparison_counts = []
    original = linking.with_both_nodes
    monkeypatch.setattr(
        linking,
        "with_both_nodes",
        lambda pairs, nodes: comparison_counts.append(pairs.count())
        or original(pairs, nodes),
    )
    # Nodes 0 and 1 match no other node, and one of them is the first pivot.
    nodes_df = spark.range(3000).selectExpr("id AS node", "least(id, 2) AS kind")
    members_df = nodes_df.selectExpr(
        "0L bucket", "node", "-kind appeal", "0 size", "0 max_partner"
    )
    with Scratch(spark, "test") as scratch:
        union_find = linking.link_buckets(
            scratch, members_df, nodes_df, lambda a, b: a.kind == b.kind
        )
        assert (
            union_find.find(nodes_df).filter(F.col("root") != F.col("kind")).count()
            == 0
        )
    assert sum(comparison_counts) < 6 * 3000


def test_scratch_removes_only_its_own_directory(spark):
    with Scratch(spark, "outer") as outer:
        outer_df = outer.store(spark.range(3))
        with Scratch(spark, "inner") as inner:
            inner_file = Path(
                urlparse(inner.store(spark.range(3)).inputFiles()[0]).path
            )
        assert not inner_file.parents[1].exists()
        assert outer_df.count() == 3
