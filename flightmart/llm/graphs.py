"""Find connected components of documents and roots of reply trees.

Each iteration is materialized to avoid recomputation.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from flightmart.folders import ScratchDir
from flightmart.llm.skew import many_to_one_join, with_group_aggregates


def connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. `pairs` is a two-column edge list.

    Alternates small-star and large-star steps (Kiveris et al., 2014) until neither changes an edge. The steps never
    increase the edge count, and they shorten long paths geometrically.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = scratch.materialize(oriented.filter("node != root").distinct())
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        edges = scratch.materialize(next(steps)(edges.select("node", "root")))
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
    return edges.select("node", "root").distinct()


def find_tree_roots(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the `root` and `depth` of every `node` that has a `parent`.

    The input must be acyclic, with at most one parent per node. Uses pointer jumping, so a tree of depth d takes about
    log2(d) iterations.
    """
    paths = scratch.materialize(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "true AS open")
    )
    while not paths.filter("open").isEmpty():
        ancestor_paths = paths.selectExpr(
            "node AS root", "struct(root, depth, open) AS onward"
        )
        extended_paths = many_to_one_join(
            paths.filter("open"), ancestor_paths, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.open, false) AS open",
        )
        paths = scratch.materialize(
            extended_paths.unionByName(paths.filter("NOT open"))
        )
    return paths.drop("open")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return with_group_aggregates(edges, ["node"], {"lowest": F.min("root")}).selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    stars = with_group_aggregates(
        symmetric_edges, ["centre"], {"lowest": F.min(least("centre", "neighbour"))}
    )
    return stars.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "lowest AS root", "lowest != centre AS moved"
    )
