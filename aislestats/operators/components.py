"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node in its neighbourhood and relabels the edges.
The graph shrinks by a constant factor on average regardless of topology, so even a long chain needs
only O(log n) iterations, each cheaper than the last. Two out of three iterations order by node id
instead of by hash, which contracts a star centred on its lowest node in a single step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from aislestats.operators.facts import filter_not_null
from aislestats.operators.skew import HotKeys, salted_join
from aislestats.storage.workspace import materialize, materialize_scoped


def group_connected_members(pairs: DataFrame) -> DataFrame:
    """Group members that are transitively connected through shared links.

    ``pairs`` holds distinct (``member``, ``link``) rows and is scanned several times; null links
    create no edges. Returns one row per member with an arbitrary ``group`` label identifying its
    component, and an ``own_links`` count that sums to the number of distinct links in the group.
    """
    valid_pairs = filter_not_null(pairs, "link").select("member", "link")
    link_owners = materialize(
        valid_pairs.groupBy("link").agg(F.min("member").alias("owner"))
    )
    edges = salted_join(valid_pairs, link_owners, ["link"]).selectExpr(
        "member AS a", "owner AS b"
    )
    labels = connected_components(edges).selectExpr("node AS member", "label")
    link_counts = link_owners.groupBy(col("owner").alias("member")).count()
    return (
        pairs.select("member")
        .distinct()
        .join(link_counts, "member", "left")
        .join(labels, "member", "left")
        .selectExpr(
            "member",
            "coalesce(label, member) AS group",
            "coalesce(count, 0) AS own_links",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` that appears in an ``a``-``b`` edge.

    The label is itself a node of the component.
    """
    return materialize_scoped(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    edges = _materialize_edges(edges)
    while not mappings or not edges.isEmpty():
        mapping = materialize(_min_neighbour_labels(edges, seed=len(mappings)))
        mappings.append(mapping)
        hot_nodes = HotKeys(edges.selectExpr("explode(array(a, b)) AS node"), ["node"])
        for endpoint in ("a", "b"):
            labelled_edges = hot_nodes.join(
                edges.withColumnRenamed(endpoint, "node"), mapping
            )
            edges = labelled_edges.drop("node").withColumnRenamed("label", endpoint)
        edges = _materialize_edges(edges)

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        joined = salted_join(mapping, final_labels, ["label"], "left")
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize(canonical_edges)


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> str:
        rank = f"xxhash64({endpoint}, {seed})" if seed % 3 == 2 else "0"
        return f"struct({rank} AS rank, {endpoint} AS label)"

    candidate_labels = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({build_sort_key('a')}, {build_sort_key('b')}) AS offer",
    )
    return candidate_labels.groupBy("node").agg(expr("min(offer).label AS label"))
