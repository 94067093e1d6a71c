"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.workspace import materialize


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")
    ).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Labels every node of the graph with the smallest node it can reach.

    ``edges`` holds one undirected edge per row in columns ``a`` and ``b`` of
    one orderable type. Returns ``node`` and ``component``, one row for each
    node that has an edge to another node. Edges with a null end, self loops
    and repeated edges change nothing; other columns are ignored; no edges
    give no rows.

    Each round points the larger neighbours of every node, then the smaller
    ones, at the smallest neighbour, until each component is a star around its
    smallest node. The number of edges never grows, hubs are reduced by
    map-side minima, and each round is written to the shared folder, so a lost
    executor costs at most one round.
    """
    pair = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    current = materialize(
        pair.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct(),
        "components",
    )
    before = _signature(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Written first: the next step reads it twice.
        large = materialize(large.distinct(), "components-large")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.explode(
                F.array(
                    F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                    F.struct(F.col("u"), F.col("m").alias("v")),
                )
            ).alias("e")
        )
        current = materialize(small.select("e.*").where("u <> v").distinct(), "components")
        after = _signature(current)
        if after == before:
            break
        before = after
    labelled = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return labelled.unionByName(roots)
