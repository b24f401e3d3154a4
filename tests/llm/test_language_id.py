"""Test language identification: Viterbi decoding against brute force, and held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from aislestats.llm.batches import sizes_to_bounds
from aislestats.llm.jobs import document_languages
from aislestats.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from aislestats.operators.bounded import create_small_dataframe
from tests.llm.corpus import read_rows, write_corpus
from tests.support import collect_rows

ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"
RUSSIAN = "погода хорошая и дети играют с друзьями в саду"
HINDI = "मौसम अच्छा है और बच्चे बगीचे में खेल रहे हैं"


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        ("en", ENGLISH),
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        ("hi", HINDI),
    ]
    train_rows += [(None, GERMAN), ("en", None)]
    train_df = create_small_dataframe(spark, train_rows, "lang string, text string")
    return train_language_model(train_df.selectExpr("*", "0 AS language", "0 AS share"))


@pytest.mark.parametrize("penalty", [0.0, 1.0, 50.0])
def test_viterbi_finds_optimal_path_for_each_text(penalty):
    bounds = sizes_to_bounds([3, 0, 6, 1, 6, 2])
    scores = np.random.default_rng(1).normal(size=(bounds[-1], 3))
    decoded = viterbi_decode(scores, bounds, penalty)
    for start, end in itertools.pairwise(bounds):
        path_scores = {
            labels: scores[range(start, end), labels].sum()
            - penalty * (np.diff(labels) != 0).sum()
            for labels in itertools.product(range(3), repeat=end - start)
        }
        assert tuple(decoded[start:end]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_language_text_into_spans(documents, model):
    parts = [
        ("en", f"{ENGLISH}, {ENGLISH}"),
        ("de", GERMAN.upper()),
        ("ru", "да"),
        ("hi", HINDI),
    ]
    text = "\N{HERB} " + ". ".join(part for _, part in parts) + "!"
    prediction = identify_languages(
        documents([(1, "ü"), (2, text)]).coalesce(1), model
    ).collect()[1]
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.lang_spans
    ] == parts
    assert prediction.lang_pred == "en" and 0.5 < prediction.score < 0.7


def test_single_foreign_word_does_not_switch_language(documents, model):
    (prediction,) = identify_languages(
        documents([(1, f"{ENGLISH} und {ENGLISH}")]), model
    ).collect()
    assert len(prediction.lang_spans) == 1 and prediction.score > 0.99


def test_handles_edge_case_texts_duplicates_and_column_collisions(documents, model):
    non_alphabetic = [None, "", "12 !? \N{HERB}", "\u0301\u0301"]
    texts = [*non_alphabetic, "ελληνικά", f"{ENGLISH} " * 200 + f"{GERMAN} " * 3_000]
    docs = documents(
        [*enumerate(texts), (None, RUSSIAN), (None, RUSSIAN)], "score", "lang"
    )
    predictions = collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "lang"
    )
    assert predictions[:2] == [(None, "ru", 1.0, "extra")] * 2
    assert [row[1:3] for row in predictions[2:6]] == [("und", 0.0)] * 4
    assert predictions[6][1] in model.languages and predictions[6][2] < 0.9
    assert predictions[7][1] == "de"
    assert identify_languages(documents([]), model).isEmpty()


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    # Of these ids, only 5 is held out.
    docs = [
        dict(doc_id=0, text=ENGLISH, lang="en"),
        dict(doc_id=5, text=GERMAN, lang="de"),
    ]
    predictions = document_languages(spark, write_corpus(tmp_path, documents=docs))
    assert collect_rows(predictions, "doc_id", "held_out", "lang_pred") == [
        (0, False, "en"),
        (5, True, "en"),
    ]
    untrained_predictions = document_languages(
        spark, write_corpus(tmp_path, documents=docs[1:])
    )
    assert collect_rows(untrained_predictions, "lang_pred", "score") == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
