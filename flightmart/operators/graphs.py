"""Graph algorithms implemented as iterative joins. Edges have `source` and `target` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, zeroifnull

from flightmart.folders import ScratchDir
from flightmart.operators.frames import union_all
from flightmart.operators.lookups import lookup
from flightmart.operators.sizing import fits_broadcast

# Number of iterations between materializations, which truncate the lineage to keep the query plan small.
_STEPS_PER_PLAN = 5


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations and return `node`, `out_weight` and `score`.

    `edges` has one row per pair of nodes, with a positive `weight`. A dangling node (one without outgoing edges)
    distributes its score evenly across all nodes, so the scores always sum to 1.
    """
    scratch = ScratchDir(edges.sparkSession)
    edges = scratch.materialize(edges)
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, weight), struct(target AS node, 0L AS weight)))"
    )
    nodes = scratch.materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    num_nodes = max(nodes.count(), 1)

    # A score is the sum of incoming contributions plus a teleport term common to all nodes. That term is modelled as a
    # virtual node with a null id, so redistributing a dangling node's score needs neither an edge to every node nor a
    # second scan of the previous iteration. A transition's `share` is the fraction of its source's value passed on.
    edge_transitions = lookup(
        edges, nodes.withColumnRenamed("node", "source"), "source"
    ).selectExpr("source", "target", f"{damping}d * weight / out_weight AS share")
    to_teleport = nodes.selectExpr(
        "node AS source",
        f"if(out_weight = 0, 1d, 1 - {damping}d) / {num_nodes} AS share",
    )
    from_nodes = union_all([edge_transitions, to_teleport])
    from_teleport = from_nodes.groupBy("target").agg(F.sum("share").alias("share"))
    transitions = scratch.materialize(union_all([from_nodes, from_teleport]))
    transitions = broadcast(transitions) if fits_broadcast(transitions) else transitions

    node_type = dict(nodes.dtypes)["node"]
    ranks = nodes.limit(1).selectExpr(
        f"CAST(NULL AS {node_type}) AS node", f"1d / {num_nodes} AS value"
    )
    for iteration in range(1, iterations + 1):
        contributions = ranks.join(transitions, expr("node <=> source"))
        ranks = contributions.groupBy(expr("target AS node")).agg(
            expr("sum(value * share) AS value")
        )
        if iteration % _STEPS_PER_PLAN == 0 or iteration == iterations:
            ranks = scratch.materialize(ranks)

    teleport = ranks.filter("node IS NULL").agg(F.sum("value")).scalar()
    return lookup(nodes, ranks, "node").select(
        "node", "out_weight", (zeroifnull("value") + teleport).alias("score")
    )


def shortest_hops(
    edges: DataFrame, start_nodes: DataFrame, graph_col: str
) -> DataFrame:
    """Return the minimum `hops` from any start `node` to every reachable node, per value of `graph_col`."""
    scratch = ScratchDir(edges.sparkSession)
    transitions = edges.selectExpr(graph_col, "source AS node", "target", "1 AS step")
    # Zero-length self-loops carry visited nodes forward without a union in every iteration.
    nodes = (
        edges.selectExpr(graph_col, "target AS node")
        .unionByName(start_nodes.select(graph_col, "node"))
        .distinct()
    )
    transitions = scratch.materialize(
        transitions.unionByName(nodes.selectExpr("*", "node AS target", "0 AS step"))
    )
    transitions = broadcast(transitions) if fits_broadcast(transitions) else transitions

    visited = start_nodes.selectExpr(graph_col, "node", "0 AS hops")
    depth = 0
    while True:
        for _ in range(_STEPS_PER_PLAN):
            expanded = visited.join(transitions, [graph_col, "node"])
            visited = expanded.groupBy(graph_col, expr("target AS node")).agg(
                expr("min(hops + step) AS hops")
            )
        visited = scratch.materialize(visited)
        depth = depth + _STEPS_PER_PLAN
        if visited.filter(f"hops = {depth}").isEmpty():
            return visited
