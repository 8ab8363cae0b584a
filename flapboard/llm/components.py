"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from flapboard.functions.frames import aggregate, join_summary
from flapboard.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``root``, the minimum ID in its component.

    Root nodes get no row of their own. The edge count never increases, adjacency lists are never
    collected, and the number of iterations is logarithmic in the length of the longest path.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS root"
    )
    while True:
        edges = materialize(edges.where("id != root").distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_roots(edges: DataFrame) -> DataFrame:
    return aggregate(edges, "id", least="min(root)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if smaller."""
    joined_df = join_summary(edges, _min_roots(edges).toDF("root", "least"), "root")
    return joined_df.selectExpr("id", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined_df = join_summary(edges, _min_roots(edges), "id")
    return joined_df.selectExpr("if(root = least, id, root) AS id", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints_df = edges.selectExpr("stack(2, id, true, root, false) AS (node, points)")
    nodes_df = aggregate(
        endpoints_df, "node", points="bool_or(points)", links="count(*)"
    )
    return nodes_df.where("points AND links > 1").count() == 0
