"""Distributed connected components for graphs that do not fit on one machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The number of iterations grows with the logarithm of the component size. Neighbours are aggregated to their
minimum rather than collected into lists, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rackwatt.llm.corpus import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    pairs = edge_list.toDF("a", "b").where("a != b")
    edges = stored(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        symmetric = edges.union(edges.select("root", "node"))
        large_star = (
            _with_min_root(symmetric)
            .where("root > node")
            .selectExpr("root AS node", "least(node, lowest) AS root")
        )
        large_star = _with_min_root(stored(large_star, "edges"))
        small_star = large_star.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = stored(small_star.distinct(), "edges")
    return edges


def _with_min_root(edges: DataFrame) -> DataFrame:
    # Materialize the aggregate separately so that Spark can apply skew-join splitting to high-degree nodes.
    return edges.join(
        stored(edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"),
        "node",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        nodes.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
