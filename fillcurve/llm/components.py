"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.operators.lookups import join_lookup
from fillcurve.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (the minimum reachable node), given (``node``, ``other``) edges.

    The minimum node of each component is omitted from the output. Neighbours are only aggregated to their minimum,
    never collected, so there is no limit on node degree.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
        large_star_df = join_lookup(edges, min_neighbours, ["other"], ["node"], "left")
        edges = large_star_df.select(
            "node", F.coalesce("least", "other").alias("other")
        )

        small_star_df = join_lookup(
            edges, _find_min_neighbours(edges), ["node"], ["other"]
        )
        edges = _orient_edges(
            small_star_df.selectExpr(
                "if(other = least, node, other) AS node", "least AS other"
            )
        )
    return edges.withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return materialize(oriented_edges.filter("node != other").distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.max("outgoing").alias("outgoing"), F.count("*").alias("degree")
    )
    return degrees.filter("outgoing = 1 AND degree > 1").count() == 0
