"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ebbline.operators.joins import lookup
from ebbline.sources.tables import Materializer


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS points), struct(low AS node, false AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1").alias("is_open"))
        .where("is_open")
        .isEmpty()
    )


def component_roots(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its component. Edges must have ``high`` > ``low``.

    The number of iterations is logarithmic in the component size, and the edge count never increases.
    """
    edges = materializer(edges.distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(materializer(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")
