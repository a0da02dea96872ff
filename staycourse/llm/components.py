"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the integer edge columns `a` and `b`.

    A component is labelled with the id of one of its nodes. Uses randomised contraction (Bögeholz,
    Brand and Todor, ICDE 2020): each node picks the node with the smallest hash among itself and
    its neighbours as its representative, and nodes with the same representative are merged. The
    graph shrinks by a constant factor per iteration, regardless of its diameter. Neighbours are
    only aggregated, never collected into adjacency lists.
    """
    edges = materialise(edges.select("a", "b"))
    mappings = [_choose_representatives(edges, 0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_choose_representatives(edges, len(mappings)))
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidate = f"IF(xxhash64({seed}, other) < xxhash64({seed}, node), other, node)"
    representative = F.expr(
        f"min_by({candidate}, xxhash64({seed}, {candidate})) AS component"
    )
    return materialise(neighbours.groupBy("node").agg(representative))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    cross_edges = edges.filter("new_a <> new_b")
    normalised = cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return materialise(normalised.distinct())
