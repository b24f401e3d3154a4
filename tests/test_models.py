"""Model tests: holdout performance, data leakage and edge-case inputs."""

from __future__ import annotations

import json
import math
import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from aislestats.operators.skew import ROWS_PER_TASK_SETTING
from aislestats.periods import Period
from aislestats.plans.models import recommendations
from aislestats.plans.models.forecast import focus_sessions_forecast
from aislestats.plans.models.imputation import subcategory_imputation
from aislestats.plans.models.propensity import purchase_propensity
from aislestats.plans.models.recommendations import item_recommendations
from aislestats.plans.models.segments import visitor_segments
from tests import odd_shop, shop
from tests.support import run_sql, sort_rows, collect_rows

FORECAST_DAYS = Period.parse("2026-08-17..2026-09-13").days()


def read_model_metrics(output_dir):
    (path,) = output_dir.glob("*_quality.json")
    return json.loads(path.read_text())


@pytest.mark.parametrize(
    "model",
    [
        purchase_propensity,
        subcategory_imputation,
        item_recommendations,
        visitor_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert collect_rows(model(spark, empty_dir)) == []


def test_propensity_ranks_buyers_higher_and_is_calibrated(spark, large_dir, tmp_path):
    scored_df = purchase_propensity(spark, large_dir, output_dir=str(tmp_path))
    expected = run_sql(
        large_dir,
        """SELECT user_pseudo_id, session_id, bool_or(event_name = 'purchase') FROM hits
           WHERE session_key IS NOT NULL GROUP BY ALL HAVING min(day) >= '2026-06-01'""",
    )
    assert collect_rows(
        scored_df, "user_pseudo_id", "session_id", "purchased"
    ) == sort_rows(expected)

    scores = pd.DataFrame(
        collect_rows(scored_df, "purchased", "score"), columns=["purchased", "score"]
    )
    positives = scores.purchased.sum()
    negatives = (~scores.purchased).sum()
    auc = (
        scores.score.rank()[scores.purchased].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.6 and scores.score.between(0, 1).all()
    assert abs(scores.score.mean() - scores.purchased.mean()) <= 0.05
    assert read_model_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )
    assert PipelineModel.load(str(tmp_path / "purchase_propensity_model")).stages


def test_propensity_uses_only_events_before_first_add_to_cart(spark, tmp_path):
    paired_events = [
        shop.view("2026-09-07 10:00", visitor="browser"),
        shop.view("2026-09-07 10:00", visitor="buyer"),
        shop.event("add_to_cart", "2026-09-07 10:05", visitor="buyer"),
        shop.view("2026-09-07 10:05", visitor="buyer", user_id="account"),
        shop.purchase("2026-09-07 10:09", visitor="buyer"),
        shop.purchase(visitor="hasty", channel="Email"),
        shop.event("add_to_cart", visitor="hasty too", channel="Paid"),
    ]
    data_dir = shop.write_tables(
        tmp_path, odd_shop.generate_tables(seed=1)["web_events"] + paired_events
    )
    scores = dict(
        collect_rows(purchase_propensity(spark, data_dir), "user_pseudo_id", "score")
    )
    assert (
        scores["browser"] == scores["buyer"] and scores["hasty"] == scores["hasty too"]
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_propensity_scores_after_another_job_has_observed_metrics(spark, run):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    events = [
        shop.view("2026-01-05 10:00", visitor="browser"),
        shop.purchase("2026-01-05 10:00", visitor="buyer"),
        shop.view(visitor="browser", session=2),
        shop.purchase(visitor="buyer", session=2),
    ]
    scores = dict(
        collect_rows(run(purchase_propensity, events), "user_pseudo_id", "score")
    )
    assert 0 < scores["browser"] < 0.5 < scores["buyer"] < 1


def test_propensity_is_constant_without_training_purchases(spark, tmp_path):
    events = [shop.view("2026-01-05 10:00"), shop.purchase(session=2)]
    assert collect_rows(
        purchase_propensity(spark, shop.write_tables(tmp_path, events))
    ) == [("v1", 2, True, 0.25)]


@pytest.mark.parametrize(
    ("tables", "least"), [("odd_dir", 0), ("sample_dir", 0.55), ("large_dir", 0.8)]
)
def test_imputation_accuracy_on_holdout_items(spark, request, tmp_path, tables, least):
    data_dir = request.getfixturevalue(tables)
    items = subcategory_imputation(spark, data_dir, output_dir=str(tmp_path)).collect()
    expected = run_sql(
        data_dir,
        """SELECT item_name,
               first(label ORDER BY n DESC, label) FILTER (label != '(not set)') AS known,
               CASE WHEN known IS NULL THEN 'unlabelled'
                   WHEN length(item_name) % 5 = 0 THEN 'holdout' ELSE 'train' END
           FROM (SELECT item_name, lower(subcategory) AS label, count(*) AS n
                 FROM entries GROUP BY ALL)
           WHERE item_name IS NOT NULL GROUP BY item_name""",
    )
    assert sort_rows(
        (item.item_name, item.known, item.role) for item in items
    ) == sort_rows(expected)
    train_labels = {item.known for item in items if item.role == "train"}
    assert {item.predicted for item in items} <= train_labels
    accuracy = np.mean(
        [item.predicted == item.known for item in items if item.role == "holdout"]
    )
    assert accuracy >= least
    assert read_model_metrics(tmp_path)["holdout_accuracy"] == pytest.approx(accuracy)


def test_holdout_items_are_excluded_from_training(spark, tmp_path):
    def make_view(name, subcategory):
        return shop.view("2026-09-07 10:00", shop.item(name, subcategory=subcategory))

    data_dir = shop.write_tables(
        tmp_path, [make_view("Stool", "Stools"), make_view("???", None)]
    )
    assert (
        collect_rows(subcategory_imputation(spark, data_dir), "predicted")
        == [(None,)] * 2
    )
    shop.add_file(data_dir, "web_events", [make_view("Oak Bed", "Beds")])
    assert (
        collect_rows(subcategory_imputation(spark, data_dir), "predicted")
        == [("beds",)] * 3
    )


def test_forecast_outperforms_both_baselines(spark, large_dir, tmp_path):
    daily_sql = "SELECT focus_key, day, count(DISTINCT session_key) FROM item_views GROUP BY ALL"
    sessions = Counter(
        {(key, day): count for key, day, count in run_sql(large_dir, daily_sql)}
    )
    rows = collect_rows(
        focus_sessions_forecast(spark, large_dir, output_dir=str(tmp_path))
    )
    keys = sorted(
        key for (key,) in run_sql(large_dir, "SELECT focus_key FROM focus_rules")
    )
    expected = [(key, day, sessions[key, day]) for key in keys for day in FORECAST_DAYS]
    assert [row[:3] for row in rows] == expected

    errors = Counter()
    for key, day, actual, forecast in rows:
        recent_mean = np.mean(
            [sessions[key, d - timedelta(days=28)] for d in FORECAST_DAYS]
        )
        errors["model_error"] += abs(actual - forecast)
        errors["last_year_error"] += abs(
            actual - sessions[key, day - timedelta(days=364)]
        )
        errors["recent_mean_error"] += abs(actual - recent_mean)
    assert read_model_metrics(tmp_path) == pytest.approx(dict(errors))
    assert errors.pop("model_error") <= 0.9 * min(errors.values())


def test_forecast_learns_weekly_seasonality_without_leakage(spark, tmp_path):
    def make_sessions(day, count):
        sofa = shop.item(subcategory="Sofas")
        return [
            shop.view(f"{day} 10:00", sofa, session=session_id)
            for session_id in range(count)
        ]

    history = Period(date(2025, 6, 1), date(2026, 8, 16)).days()
    events = [
        hit
        for day in history
        for hit in make_sessions(day, 12 if day.weekday() == 6 else 6)
    ]
    data_dir = shop.write_tables(tmp_path, events)
    before = collect_rows(
        focus_sessions_forecast(spark, data_dir), "focus_key", "day", "forecast"
    )
    for key, day, forecast in before:
        expected = (12 if day.weekday() == 6 else 6) if key == "sofas" else 0
        assert forecast == pytest.approx(expected, abs=0.5)

    shop.add_file(data_dir, "web_events", make_sessions(FORECAST_DAYS[0], 500))
    assert (
        collect_rows(
            focus_sessions_forecast(spark, data_dir), "focus_key", "day", "forecast"
        )
        == before
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_forecast_is_finite_on_sparse_series(spark, request, tables):
    rows = focus_sessions_forecast(spark, request.getfixturevalue(tables)).collect()
    assert len(rows) == len(shop.RULES) * len(FORECAST_DAYS)
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)


@pytest.mark.parametrize(
    ("tables", "least_lift"), [("odd_dir", 0), ("sample_dir", 1.2)]
)
def test_recommender_returns_top_k_unseen_items_and_outperforms_popularity_baseline(
    spark, request, tmp_path, tables, least_lift
):
    data_dir = request.getfixturevalue(tables)
    view_sequences = run_sql(
        data_dir,
        """SELECT user_pseudo_id, list(item_name ORDER BY first_us, item_name)
           FROM (SELECT user_pseudo_id, item_name, min(event_timestamp) AS first_us
                 FROM item_views GROUP BY ALL)
           WHERE user_pseudo_id IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL""",
    )
    holdout = {
        visitor: names.pop() for visitor, names in view_sequences if len(names) > 1
    }
    viewer_counts = Counter(name for _, names in view_sequences for name in names)
    popular_items = sorted(viewer_counts, key=lambda name: (-viewer_counts[name], name))

    recs_by_visitor = defaultdict(list)
    recs_df = item_recommendations(spark, data_dir, output_dir=str(tmp_path))
    for visitor, rank, name, holdout_item in collect_rows(recs_df):
        recs_by_visitor[visitor].append(name)
        assert (
            rank == len(recs_by_visitor[visitor]) and holdout_item == holdout[visitor]
        )
    hit_rates = Counter()
    for visitor, seen in view_sequences:
        if visitor in holdout:
            recs = set(recs_by_visitor[visitor])
            assert (
                len(recs)
                == len(recs_by_visitor[visitor])
                == min(10, len(viewer_counts) - len(seen))
            )
            assert recs <= viewer_counts.keys() and recs.isdisjoint(seen)
            baseline = islice((name for name in popular_items if name not in seen), 10)
            hit_rates["hit_rate"] += (holdout[visitor] in recs) / len(holdout)
            hit_rates["popular_items_hit_rate"] += (holdout[visitor] in baseline) / len(
                holdout
            )
    assert read_model_metrics(tmp_path) == pytest.approx(
        {"visitors": len(holdout), **hit_rates}
    )
    assert hit_rates["hit_rate"] >= least_lift * hit_rates["popular_items_hit_rate"]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_dir"])
def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    views = run_sql(
        data_dir,
        """SELECT user_pseudo_id, lower(category) FROM item_views
           WHERE user_pseudo_id IS NOT NULL AND lower(category) != '(not set)'""",
    )
    counts = pd.DataFrame(views).value_counts().unstack(fill_value=0).sort_index()
    segments_df = visitor_segments(spark, data_dir, output_dir=str(tmp_path))
    actual = pd.DataFrame(
        collect_rows(segments_df), columns=segments_df.columns
    ).set_index("user_pseudo_id")
    assert actual.views.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.segment.between(0, 7).all()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.segment).mean()
    assigned_sq_dist = (
        (profiles.to_numpy() - centroids.loc[actual.segment].to_numpy()) ** 2
    ).sum(axis=1)
    min_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert np.allclose(actual.distance, assigned_sq_dist, rtol=0, atol=1e-6)
    assert assigned_sq_dist.sum() <= ((profiles - profiles.mean()) ** 2).sum().sum() / 2
    assert np.mean(assigned_sq_dist <= min_sq_dist + 1e-12) >= 0.95
    assert actual.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1

    stored = pd.read_parquet(tmp_path / "segments")
    assert (
        dict(zip(stored.segment, stored.visitors))
        == actual.segment.value_counts().to_dict()
    )
    stored_centroids = stored.pivot(
        index="segment", columns="category", values="mean_share"
    )
    assert np.allclose(stored_centroids.fillna(0), centroids)


def test_segments_handle_high_cardinality_categories(run):
    items = [shop.item(category=f"Aisle {i}") for i in range(10_001)]
    events = [shop.view("2026-09-07 10:00", *items, visitor="crawler"), shop.view()]
    rows = collect_rows(run(visitor_segments, events))
    assert [row[:2] for row in rows] == [("crawler", 10_001), ("v1", 1)]
    assert rows[0][2] != rows[1][2] and [row[3] for row in rows] == pytest.approx(
        [0, 0]
    )


def test_recommender_reports_pruned_weight(run, tmp_path):
    # D is held out. Summed over both directions, A-B and B-C have weight 2 and A-C has weight 1.
    events = [shop.view("2026-09-07 10:00", *map(shop.item, "ABCD"))]
    run(
        item_recommendations,
        events,
        near_steps=1,
        neighbours=1,
        output_dir=str(tmp_path),
    )
    assert json.loads((tmp_path / "item_neighbours_shape.json").read_text()) == {
        "near_steps": 1,
        "neighbours": 1,
        "weight_beyond_near_steps": 0.2,
        "weight_beyond_neighbours": 0.2,
    }


def random_view_sequences(lengths, items):
    rng = random.Random(1)
    names = [f"Item {i}" for i in range(items)]
    return {f"v{i}": rng.sample(names, length) for i, length in enumerate(lengths)}


def make_view_events(view_sequences):
    return [
        shop.view(
            "2026-09-07 10:00",
            shop.item(name),
            visitor=visitor,
            event_timestamp=position,
        )
        for visitor, names in view_sequences.items()
        for position, name in enumerate(names)
    ]


def test_recommender_does_not_shuffle_a_row_per_score_contribution(
    tmp_path, pytestconfig
):
    events = make_view_events(random_view_sequences([6] * 1000, items=400))
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    settings = [
        "spark.master=local[2]",
        "spark.sql.shuffle.partitions=4",
        "spark.sql.autoBroadcastJoinThreshold=-1",
        "spark.eventLog.enabled=true",
        "spark.eventLog.compress=false",
        "spark.eventLog.rolling.enabled=false",
        f"spark.eventLog.dir={log_dir}",
    ]
    job_args = ["item_recommendations", shop.write_tables(tmp_path, events)]
    options = [
        f"--save-as={tmp_path / 'rows'}",
        *(f"--conf={setting}" for setting in settings),
    ]
    command = [sys.executable, "-m", "aislestats", *job_args, *options]
    # Capturing the output also waits for the JVM, which finalizes the event log on exit.
    subprocess.run(
        command, cwd=pytestconfig.rootpath, check=True, capture_output=True, timeout=600
    )

    (event_log,) = log_dir.glob("local-*")
    shuffle_records = sum(
        entry["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for entry in map(json.loads, event_log.read_bytes().splitlines())
        if "Task Metrics" in entry
    )
    assert len(pd.read_parquet(tmp_path / "rows")) == 10_000
    assert len(events) < shuffle_records < 15 * len(events)


@pytest.mark.parametrize("rows_per_task", [2, 100, 200_000])
def test_recommendations_match_reference_regardless_of_partitioning(
    run, setting, monkeypatch, rows_per_task
):
    setting(ROWS_PER_TASK_SETTING, rows_per_task)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(recommendations, "_BROADCAST_NAMES", 7)
    view_sequences = random_view_sequences([1, 2, 3, 4, 5, 9] * 10 + [115], items=120)
    view_sequences["loner"] = ["Seen by nobody else", "Never in training"]

    train_sequences = {
        visitor: names[:-1] or names for visitor, names in view_sequences.items()
    }
    viewer_counts = Counter(
        name for names in train_sequences.values() for name in names
    )
    popular_items = sorted(viewer_counts, key=lambda name: (-viewer_counts[name], name))
    weights = defaultdict(Counter)
    for names in train_sequences.values():
        for (position, name), (neighbour_position, neighbour) in permutations(
            enumerate(names), 2
        ):
            if abs(position - neighbour_position) <= 3:
                weights[name][neighbour] += 1_000_000 // abs(
                    position - neighbour_position
                )
    expected = []
    for visitor, (*names, holdout_item) in view_sequences.items():
        scores = Counter()
        for age, name in enumerate(reversed(names), 2):
            for neighbour in sorted(
                popular_items, key=weights[name].__getitem__, reverse=True
            )[:20]:
                scores[neighbour] += (
                    weights[name][neighbour] // (viewer_counts[name] + 10) // age
                )
        candidates = [name for name in popular_items if names and name not in names]
        top_items = sorted(candidates, key=scores.__getitem__, reverse=True)[:10]
        expected += [
            (visitor, rank, name, holdout_item)
            for rank, name in enumerate(top_items, 1)
        ]
    assert collect_rows(
        run(item_recommendations, make_view_events(view_sequences))
    ) == sort_rows(expected)
