"""Test connected components, PageRank and Markov attribution against reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pytest

from aislestats.operators.bounded import create_small_dataframe
from aislestats.operators.components import connected_components
from aislestats.operators.pagerank import page_rank
from aislestats.plans.graphs.browsing import item_browse_rank
from aislestats.plans.graphs.identities import item_identity_groups, visitor_stitching
from aislestats.plans.journeys.attribution import markov_channel_attribution
from tests import shop
from tests.support import run_sql, assert_same_rows, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_connected_components(pairs):
    """Yield ``[members, links]`` for each connected component, computed by merging sets."""
    component_by_node = {}
    for member, link in pairs:
        nodes = [("member", member), *([] if link is None else [("link", link)])]
        merged = frozenset(nodes).union(
            *(component_by_node.get(node, ()) for node in nodes)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    for component in set(component_by_node.values()):
        yield [
            [name for node_type, name in component if node_type == target_type]
            for target_type in ("member", "link")
        ]


def reference_page_rank(nodes, weights, iterations):
    in_weights, out_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return [(node, scores[node], in_weights[node], out_weights[node]) for node in nodes]


def reference_conversion_probability(transitions, channels, removed_channel=None):
    states = [
        "<start>",
        *(channel for channel in channels if channel != removed_channel),
    ]
    out_counts = np.array(
        [
            sum(n for (source, _), n in transitions.items() if source == s)
            for s in states
        ]
    )
    transition_matrix = (
        np.array([[transitions[a, b] for b in states] for a in states])
        / out_counts[:, None]
    )
    direct_conversion_probs = (
        np.array([transitions[state, "<bought>"] for state in states]) / out_counts
    )
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix, direct_conversion_probs
    )[0]


def test_connected_components_with_long_chain_and_hub(spark, setting):
    setting("spark.aislestats.rowsPerTask", 50)
    chain_edges = [(node, node + 1) for node in range(150)]
    hub_edges = [(1_000, node) for node in range(1_001, 1_400)]
    edges_df = create_small_dataframe(
        spark,
        [*chain_edges, *hub_edges, (2_000, 2_001), (2_001, 2_000), (9, 9)],
        "a int, b int",
    )
    components = defaultdict(list)
    for node, label in collect_rows(connected_components(edges_df)):
        components[label].append(node)
    assert all(label in nodes for label, nodes in components.items())
    assert list(components.values()) == [
        list(range(151)),
        list(range(1_000, 1_400)),
        [2_000, 2_001],
    ]


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_with_hub_dangling_and_isolated_nodes(spark):
    weights = {(0, node): node for node in range(1, 30)} | {
        (1, 0): 1,
        (2, 3): 5,
        (30, 2): 1,
    }
    nodes_df = spark.range(32).selectExpr("int(id) AS node")
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        nodes_df,
        create_small_dataframe(spark, edges, "source int, target int, weight bigint"),
        7,
        0.85,
    )
    assert_same_rows(ranks_df.collect(), reference_page_rank(range(32), weights, 7))


def test_item_identity_groups(spark, data_dir):
    from_clause = "FROM entries WHERE item_name != '(not set)'"
    pairs = run_sql(
        data_dir,
        f"SELECT DISTINCT item_name, nullif(nullif(item.item_id, ''), '(not set)') {from_clause}",
    )
    revenue_by_item = dict(
        run_sql(data_dir, f"SELECT item_name, sum(amount) {from_clause} GROUP BY ALL")
    )
    expected = []
    for names, ids in reference_connected_components(pairs):
        group_revenue = sum(revenue_by_item[name] for name in names).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        expected += [
            (name, min(names), len(names), len(ids), float(group_revenue))
            for name in names
        ]
    assert_same_rows(item_identity_groups(spark, data_dir).collect(), expected)


def test_visitor_stitching(spark, data_dir):
    from_clause = "FROM hits WHERE user_pseudo_id IS NOT NULL"
    pairs = run_sql(
        data_dir, f"SELECT DISTINCT user_pseudo_id, nullif(user_id, '') {from_clause}"
    )
    orders_by_device = dict(
        run_sql(
            data_dir,
            f"SELECT user_pseudo_id, list(transaction_id) {from_clause} GROUP BY ALL",
        )
    )
    expected = []
    for devices, accounts in reference_connected_components(pairs):
        order_ids = {
            order for device in devices for order in orders_by_device[device]
        } - {None}
        expected += [
            (device, min(devices), len(devices), len(accounts), len(order_ids))
            for device in devices
        ]
    assert_same_rows(visitor_stitching(spark, data_dir).collect(), expected)


def test_item_browse_rank(spark, data_dir):
    views = run_sql(
        data_dir,
        """SELECT DISTINCT session_key, event_timestamp, item_name FROM item_views
           WHERE session_key IS NOT NULL AND item_name IS NOT NULL""",
    )
    transitions = Counter(
        (view[2], next_view[2])
        for view, next_view in pairwise(sorted(views))
        if view[0] == next_view[0] and view[2] != next_view[2]
    )
    expected = reference_page_rank({name for _, _, name in views}, transitions, 20)
    assert_same_rows(item_browse_rank(spark, data_dir).collect(), expected)


def test_markov_attribution_matches_reference_removal_effects(spark, data_dir):
    first_purchase_times = dict(
        run_sql(
            data_dir,
            """SELECT user_pseudo_id, min(event_timestamp) FROM hits
               WHERE event_name = 'purchase' GROUP BY ALL""",
        )
    )
    touchpoints = run_sql(
        data_dir,
        """SELECT DISTINCT user_pseudo_id, event_timestamp, channel FROM hits
           WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL""",
    )
    paths = defaultdict(list)
    for visitor, timestamp, channel in sorted(touchpoints):
        if timestamp <= first_purchase_times.get(visitor, timestamp):
            paths[visitor].append(channel)
    transitions, channel_counts = Counter(), Counter()
    for visitor, path in paths.items():
        transitions.update(
            pairwise(
                [
                    "<start>",
                    *path,
                    "<bought>" if visitor in first_purchase_times else "<lost>",
                ]
            )
        )
        channel_counts.update(path)

    removal_effects = {
        name: 1
        - reference_conversion_probability(transitions, channel_counts, name)
        / reference_conversion_probability(transitions, channel_counts)
        for name in channel_counts
    }
    conversion_count = len(paths.keys() & first_purchase_times.keys())
    expected = [
        (
            name,
            channel_counts[name],
            effect,
            conversion_count * effect / sum(removal_effects.values()),
        )
        for name, effect in removal_effects.items()
    ]
    assert_same_rows(markov_channel_attribution(spark, data_dir).collect(), expected)


def test_removal_effect_is_null_without_conversions_and_zero_for_non_converting_channel(
    spark, tmp_path
):
    events = [
        shop.event("session_start", visitor="a", channel="Email"),
        shop.event("session_start", visitor="b", channel="Paid"),
    ]
    data_dir = shop.write_tables(tmp_path, events)
    assert collect_rows(markov_channel_attribution(spark, data_dir)) == [
        ("Email", 1, None, None),
        ("Paid", 1, None, None),
    ]
    shop.add_file(data_dir, "web_events", [shop.purchase(visitor="a")])
    assert collect_rows(markov_channel_attribution(spark, data_dir)) == [
        ("Email", 1, 1.0, 1.0),
        ("Paid", 1, 0.0, 0.0),
    ]


def test_markov_attribution_with_thousands_of_channels_and_one_hub(run):
    events = []
    for visitor in map(str, range(2_000)):
        events.append(
            shop.event("session_start", visitor=visitor, channel=f"Campaign {visitor}")
        )
        events.append(shop.event("session_start", visitor=visitor, channel="Direct"))
    events += [shop.purchase(visitor=str(i)) for i in range(500)]
    expected = [(f"Campaign {i}", 1, 1 / 2_000, 0.125) for i in range(2_000)]
    actual = run(markov_channel_attribution, events).collect()
    assert_same_rows(actual, [*expected, ("Direct", 2_000, 1.0, 250.0)])


def test_removal_effect_is_one_for_every_channel_on_single_long_path(run):
    events = [
        shop.event("session_start", channel=f"Campaign {i}") for i in range(2_001)
    ]
    actual = (
        run(markov_channel_attribution, [*events, shop.purchase()])
        .drop("channel")
        .collect()
    )
    assert_same_rows(actual, [(1, 1.0, 1 / 2_001)] * 2_001)
