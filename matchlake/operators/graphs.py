"""Graph algorithms that take a logarithmic number of iterations, each materialized to shared storage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.operators.groups import max_solver_rows
from matchlake.operators.joins import join_aggregate
from matchlake.sources.scratch import materialize
from matchlake.tasks.link_contraction import EDGES_PER_BATCH, contract_links


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its component, omitting the smallest itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Before each iteration, edges are
    contracted locally in partitions sized to the per-task limit. Once the remaining edges fit in one
    task, a final contraction resolves them. No task collects a node's neighbours beyond that limit.
    """
    edges = edges.filter(f"{src} != {dst}").select(
        *named_exprs(high=f"greatest({src}, {dst})", low=f"least({src}, {dst})")
    )
    edges_per_task = min(max_solver_rows(edges.sparkSession), EDGES_PER_BATCH)
    edges = _contract_edges(edges)
    while (num_edges := edges.count()) > edges_per_task and not _is_star_forest(edges):
        rewired = _small_star(_large_star(edges)).distinct()
        edges = _contract_edges(
            rewired.repartition(math.ceil(num_edges / edges_per_task))
        )
    stars = (
        _contract_edges(edges.coalesce(1))
        if num_edges <= edges_per_task
        else edges.distinct()
    )
    return stars.selectExpr("high AS node", "low AS smallest")


def resolve_terminal_nodes(
    nodes: DataFrame, node: str, successor: str, attribute: str
) -> DataFrame:
    """Follow ``successor`` pointers, which must be acyclic, to each node's terminal node.

    Adds the struct ``end``: the terminal ``node``, the number of ``steps`` to it, and its value of
    ``attribute``. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    initial_expr = f"""struct(coalesce({successor}, {node}) AS node, int({successor} IS NOT NULL) AS steps,
                       {attribute}, {successor} IS NULL AS is_reached)"""
    jump_expr = f"""struct(ahead.node AS node, `end`.steps + ahead.steps AS steps,
                      ahead.{attribute} AS {attribute}, ahead.is_reached AS is_reached)"""
    paths = materialize(nodes.select("*", *named_exprs(end=initial_expr)))
    while not (unresolved := paths.filter("NOT `end`.is_reached")).isEmpty():
        jump_targets = paths.select(*named_exprs(_via=node, ahead="`end`"))
        advanced = unresolved.select("*", *named_exprs(_via="`end`.node")).join(
            jump_targets, "_via"
        )
        advanced = advanced.select(*nodes.columns, *named_exprs(end=jump_expr))
        paths = materialize(paths.filter("`end`.is_reached").unionByName(advanced))
    return paths


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges per partition. Materialize before any shuffle, as retries may emit different edges."""
    return materialize(edges.mapInArrow(contract_links, "high bigint, low bigint"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    violation_expr = "min(neighbour) < node AND min(neighbour) != max(neighbour)"
    return (
        edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
        .groupBy("node")
        .agg(*named_exprs(is_unsettled=violation_expr))
        .filter("is_unsettled")
        .isEmpty()
    )


def _min_lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named_exprs(smallest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_lower_neighbour(edges).withColumnRenamed("high", "low")
    joined = join_aggregate(edges, min_neighbours, ["low"], "left")
    return joined.select("high", *named_exprs(low="coalesce(smallest, low)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _min_lower_neighbour(edges), ["high"])
    return joined.select(
        *named_exprs(high="if(low = smallest, high, low)", low="smallest")
    )
