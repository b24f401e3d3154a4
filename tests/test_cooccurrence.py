"""Test each co-occurrence code path against a brute-force pair count."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from aislestats.operators.bounded import create_small_dataframe
from aislestats.operators.cooccurrence import (
    find_frequent_pairs,
    find_top_cooccurring_items,
)
from tests.support import sort_rows, collect_rows

# Thresholds at which zero, one, five and most groups count as large (the last in several blocks).
BASKET_SIZES = [500, 45, 15, 2]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    items = [f"item {i}" for i in range(80)]
    sizes = [60, 40, 30, 30, 20, *[rng.choice([1, 2, 3, 3, 5]) for _ in range(120)]]
    random_baskets = [rng.sample(items, size) for size in sizes]
    return [*random_baskets, random_baskets[-1], ["alone"], ["once", "item 1"]]


@pytest.fixture
def memberships(spark, baskets):
    pairs = [
        (group_id, item) for group_id, basket in enumerate(baskets) for item in basket
    ]
    return create_small_dataframe(spark, pairs + pairs[::7], "group int, item string")


def reference_cooccurrences(baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    return [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]


@pytest.mark.parametrize("crowd_size", BASKET_SIZES)
def test_frequent_pairs_match_reference(memberships, baskets, crowd_size):
    expected = [pair for pair in reference_cooccurrences(baskets) if pair[0] < pair[1]]
    assert collect_rows(find_frequent_pairs(memberships, crowd_size)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("crowd_size", BASKET_SIZES)
def test_top_cooccurring_items_match_reference(memberships, baskets, crowd_size):
    ranks, expected = Counter(), []
    for pair in sorted(
        reference_cooccurrences(baskets), key=lambda pair: (-pair[2], pair[1])
    ):
        ranks[pair[0]] += 1
        if ranks[pair[0]] <= 3:
            expected.append((*pair, ranks[pair[0]]))
    assert collect_rows(
        find_top_cooccurring_items(memberships, 3, crowd_size)
    ) == sort_rows(expected)


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS group", "id AS item")
    small_basket_df = spark.range(3).selectExpr("1L AS group", "id AS item")
    actual = collect_rows(
        find_frequent_pairs(large_basket_df.union(small_basket_df)),
        "item",
        "other",
        "shared",
    )
    assert actual == [(0, 1, 2), (0, 2, 2), (1, 2, 2)]


def test_top_cooccurring_items_avoid_quadratic_cost_for_crawler_sessions(spark):
    crawlers_df = spark.range(100_000).selectExpr(
        "explode(array(0L, 1L, 2L)) AS group", "id AS item"
    )
    shopper_df = spark.range(70, 72).selectExpr("3L AS group", "id AS item")
    top_items_df = find_top_cooccurring_items(crawlers_df.union(shopper_df), 2)
    assert top_items_df.count() == 200_000
    actual = collect_rows(
        top_items_df.filter("item IN (0, 70)"), "item", "rank", "other", "shared"
    )
    assert actual == [(0, 1, 1, 3), (0, 2, 2, 3), (70, 1, 71, 4), (70, 2, 0, 3)]


def test_counts_are_exact_for_many_large_sessions(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 250)
    incidence_matrix = np.random.default_rng(1).random((300, 2_500)) < 0.25
    memberships = create_small_dataframe(
        spark, np.argwhere(incidence_matrix).tolist(), "group int, item int"
    )
    pair_counts = incidence_matrix.T.astype(np.float32) @ incidence_matrix
    np.fill_diagonal(pair_counts, 0)
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :2].tolist()
    expected = [
        (a, rank, b, pair_counts[a, b])
        for a in range(2_500)
        for rank, b in enumerate(top_items[a], 1)
    ]
    assert (
        collect_rows(
            find_top_cooccurring_items(memberships, 2),
            "item",
            "rank",
            "other",
            "shared",
        )
        == expected
    )
