"""Distributed union-find over numeric node IDs, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.scratch import Scratch
from tallyfold.operators.joins import broadcast_if_small


class UnionFind:
    """Disjoint sets, stored as a table mapping each non-root node to the smallest node in its set.

    A union attaches each root to its smallest adjacent root and compresses paths by pointer
    jumping, until no edge connects two sets. The number of roots with remaining edges at least
    halves every two iterations.
    """

    def __init__(self, scratch: Scratch) -> None:
        self._scratch = scratch
        self._parents: DataFrame | None = None

    def find(self, df: DataFrame) -> DataFrame:
        """Add a `root` column containing the root of each row's `node`."""
        return _replace_with_parent(
            df.withColumn("root", F.col("node")), self._parents, "root"
        )

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose nodes `one` and `other` are in different sets."""
        with_roots = pairs
        for node_col in ("one", "other"):
            root_col = f"root_of_{node_col}"
            with_roots = _replace_with_parent(
                with_roots.withColumn(root_col, F.col(node_col)),
                self._parents,
                root_col,
            )
        return with_roots.filter("root_of_one <> root_of_other").select(*pairs.columns)

    def union(self, pairs: DataFrame) -> None:
        """Merge the sets containing each row's `one` and `other` nodes."""
        edges = self._between_roots(pairs, self._parents)
        while edges.count():
            min_neighbours = (
                edges.groupBy("one").agg(F.min("other")).toDF("child", "parent")
            )
            new_parents = self._compressed(min_neighbours)
            if self._parents is None:
                self._parents = new_parents
            else:
                self._parents = self._pointers(
                    _replace_with_parent(self._parents, new_parents, "parent").union(
                        new_parents
                    )
                )
            edges = self._between_roots(edges, new_parents)

    def _between_roots(self, edges: DataFrame, parents: DataFrame | None) -> DataFrame:
        """Return the edges between distinct roots, with the larger root in `one`."""
        root_edges = _replace_with_parent(
            _replace_with_parent(edges, parents, "one"), parents, "other"
        ).filter("one <> other")
        oriented_edges = root_edges.select(
            F.greatest("one", "other"), F.least("one", "other")
        )
        return self._scratch.store(oriented_edges.toDF("one", "other"))

    def _compressed(self, parents: DataFrame) -> DataFrame:
        parents = self._pointers(parents)
        while parents.join(
            parents.select(F.col("child").alias("parent")), "parent", "semi"
        ).count():
            parents = self._pointers(_replace_with_parent(parents, parents, "parent"))
        return parents

    def _pointers(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(self._scratch.store(df))


def _replace_with_parent(
    df: DataFrame, parents: DataFrame | None, column: str
) -> DataFrame:
    """Replace the node in `column` with its parent, if it has one."""
    if parents is None:
        return df
    joined = df.join(
        parents.toDF("_from", "_to"), F.col(column) == F.col("_from"), "left"
    )
    return joined.withColumn(column, F.coalesce("_to", column)).select(*df.columns)
