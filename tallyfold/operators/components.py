"""Compute the connected components of a graph from its edge list.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of
iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.skew import with_group_aggregates
from tallyfold.session import materialize

# With Arrow's default of 10,000 rows per batch, a task holds at most 250,000 edges at a time.
_BATCHES_PER_CHUNK = 25


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Edges with a null endpoint are ignored.
    """
    oriented_edges = (
        df.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    edges = materialize(
        oriented_edges.mapInPandas(_contract_batches, oriented_edges.schema)
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    return (
        with_group_aggregates(symmetric_edges, ["centre"], least=F.min("neighbour"))
        .where(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"), F.least("centre", "least").alias("root")
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        with_group_aggregates(edges, ["node"], least=F.min("root"))
        .select(child.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("role") == "node").alias("points")
    )
    return degrees.where(F.col("points") & (F.col("edges") > 1)).isEmpty()


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each bounded chunk of edges into stars, saving iterations without a shuffle."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        codes, nodes = pd.factorize(
            pd.concat([edges["node"], edges["root"]]), sort=True
        )
        endpoints = codes.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = roots != np.arange(len(nodes))
        yield pd.DataFrame({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
