"""Tests for the rule ensemble: text statistics, compiled rules, dirty labels and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aislestats.llm.jobs import document_quality
from aislestats.llm.quality import (
    Condition,
    RuleModel,
    score_quality,
    train_quality_model,
)
from aislestats.llm.text_statistics import text_statistics
from aislestats.operators.bounded import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, read_rows, write_corpus
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_for_short_and_null_text(documents):
    docs_df = documents([(1, "Go go go.\n\nGo go go.\n#12345"), (2, None)]).orderBy(
        "doc_id"
    )
    short_stats, null_stats = (
        row[0].asDict() for row in docs_df.select(text_statistics("text")).collect()
    )
    assert short_stats == {
        "words": 7,
        "chars_per_word": 27 / 7,
        "words_per_line": 7 / 3,
        "short_word_share": 6 / 7,
        "repeated_word_share": 3 / 7,
        "repeated_triple_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
        "capital_share": 2 / 27,
        "digit_share": 5 / 27,
        "stop_share": 2 / 27,
        "symbol_share": 1 / 27,
    }
    assert set(null_stats.values()) == {0}


def test_repeated_word_share_is_stable_across_text_lengths(documents):
    docs_df = documents(
        (n_words, random_text(n_words, 1, vocabulary=300))
        for n_words in (1_000, 50_000)
    )
    (short_text_share,), (long_text_share,) = docs_df.select(
        text_statistics("text")["repeated_word_share"]
    ).collect()
    assert long_text_share == pytest.approx(short_text_share, abs=0.03)


def test_score_is_sigmoid_of_summed_rule_weights(documents):
    rule = (Condition("words", True, 2), Condition("digit_share", False, 0))
    model = RuleModel(-1.0, {rule: 3.0, (Condition("words", False, 0),): -2.0})
    docs_df = documents(enumerate(["a b c", "a b", "a b 1", None]), "score", "words")
    actual = collect_rows(score_quality(docs_df, model), "doc_id", "score", "predicted")
    expected = [1 / (1 + math.exp(-log_odds)) for log_odds in (2, -1, -1, -3)]
    assert actual == [
        (n, pytest.approx(score), n == 0) for n, score in enumerate(expected)
    ]
    assert str(model).split("\n")[1] == "+3.00 if words > 2 and digit_share <= 0"


def test_training_handles_invalid_and_duplicate_labels_with_row_limit(spark, documents):
    # Documents with odd IDs are synthetic spam.
    records = [
        (n, "BUY NOW!!! " * (n + 5) if n % 2 else random_text(n + 20, n))
        for n in range(120)
    ]
    labels = [(n, 1 - n % 2) for n in range(120)] * 2 + [
        (0, 0),
        (None, 1),
        (2, None),
        (999, 0),
    ]
    docs_df = documents(records * 2, "label", "quality", "statistics", "features")
    model = train_quality_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), max_rows=80
    )
    unseen_texts = [random_text(100_000, 1), "BUY NOW!!! " * 500, *EDGE_CASE_TEXTS]
    predictions = collect_rows(
        score_quality(documents(enumerate(unseen_texts)), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert [row[1] for row in predictions[:2]] == [1, 0] and all(
        0 <= row[2] <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1), ([1, 1], 1), ([0], 0), ([0, 1], 0.5)]
)
def test_degenerate_training_data_produces_constant_score(
    spark, documents, marks, score
):
    docs_df = documents([(0, "same"), (1, "same")])
    model = train_quality_model(
        docs_df, create_small_dataframe(spark, list(enumerate(marks)), LABELS_SCHEMA)
    )
    assert collect_rows(score_quality(docs_df, model), "score") == [(score,)] * 2


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Of these IDs, only 5 is held out.
    docs = [dict(doc_id=0, text="Fine."), dict(doc_id=5, text="###")]
    labels = [dict(doc_id=0, quality=1), dict(doc_id=5, quality=0)]
    result_df = document_quality(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert collect_rows(result_df) == [(0, False, 1.0, 1), (5, True, 1.0, 1)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = document_quality(spark, sample_dir).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in predictions
                    if true_labels.get(r.doc_id) == label
                ]
            )
            >= 0.9
        )
