"""Compute the connected components of a graph from its edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations scales
with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the `(node, root)` edges to its component's minimum node, as `root`. Roots get no row."""
    edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = materialize(edges.distinct(), "components")
        if _are_disjoint_stars(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "components"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(*aliased_columns(via="node")).agg(
        *aliased_columns(least="min(root)")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.selectExpr("node", "coalesce(least, via) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(*aliased_columns(least="min(root)"))
    return lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a root has exactly one and is not a root itself."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    node_flags = endpoints.groupBy("node").agg(
        *aliased_columns(tangled="bool_or(has_root) AND count(1) > 1")
    )
    return node_flags.filter("tangled").isEmpty()
