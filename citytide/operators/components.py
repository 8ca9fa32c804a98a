"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration every node merges into its leader: the node with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor per iteration regardless of shape, so even long chains take O(log n).
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytide.operators.joins import lookup
from citytide.storage import materialize, materialized


def with_connected_component(
    rows: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column that is equal for rows whose ``node_col`` values are connected by ``edges``.

    ``edges`` has the columns ``a`` and ``b``. Each component is identified by one of its nodes.
    """
    leader_mappings = _contract_graph(edges)
    # Later mappings are smaller, so composing them in reverse keeps all but the final join small.
    while len(leader_mappings) > 1:
        last_mapping = leader_mappings.pop()
        leader_mappings[-1] = materialize(
            _relabel_nodes(leader_mappings[-1], "leader", last_mapping), "leaders"
        )
    labelled = rows.withColumn("component", F.col(node_col))
    return (
        _relabel_nodes(labelled, "component", leader_mappings[0])
        if leader_mappings
        else labelled
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Return each iteration's node-to-leader mapping. Its edges are released once the next ones are materialized."""
    leader_mappings: list[DataFrame] = []
    with ExitStack() as cleanup_stack:
        while True:
            with cleanup_stack.pop_all():
                edges = cleanup_stack.enter_context(
                    materialized(_normalize_edges(edges), "edges")
                )
            if edges.isEmpty():
                return leader_mappings
            leader_mappings.append(_select_leaders(edges, seed=len(leader_mappings)))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", leader_mappings[-1]),
                "b",
                leader_mappings[-1],
            )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration orders by node ID alone, which immediately collapses any star whose hub is its smallest node.
    priorities = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in ("a", "b")
    }
    endpoints = [
        F.struct(priority.alias("draw"), F.col(endpoint).alias("node"))
        for endpoint, priority in priorities.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader")),
        "leaders",
    )


def _relabel_nodes(rows: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    joined = lookup(
        rows,
        leaders.select(F.col("node").alias(node_col), F.col("leader").alias("_leader")),
        [node_col],
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")
