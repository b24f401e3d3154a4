"""Test substring deduplication against a reference implementation that indexes every n-gram."""

from __future__ import annotations

import pytest

from aislestats.llm.jobs import repeated_passages
from aislestats.llm.plain_sql import REPEATED_PASSAGES_SQL
from aislestats.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    random_text,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_rows

PASSAGE = random_text(60, 1)


def reference_substring_dedup(records, window):
    def extract_ngrams(text):
        words = split_on_whitespace(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (r for r in records if r[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in records:
        doc_ngrams = enumerate(extract_ngrams(text) if doc_id is not None else [])
        duplicate_positions = {
            i + offset
            for i, ngram in doc_ngrams
            if min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        kept_words = [
            word
            for i, word in enumerate(split_on_whitespace(text))
            if i not in duplicate_positions
        ]
        yield doc_id, len(kept_words) + len(duplicate_positions), " ".join(kept_words)


def assert_matches_reference(documents, records, window=13, **options):
    result_df = remove_duplicate_substrings(documents(records), window, **options)
    expected = sort_rows(reference_substring_dedup(records, window))
    assert collect_rows(result_df, "doc_id", "n_words", "kept_text") == expected


def test_duplicate_passages_and_edge_cases_match_reference(documents):
    words = PASSAGE.split()
    records = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (90, PASSAGE),
        (-(2**63), f"{random_text(5, 2)}\n{PASSAGE}"),
        (21, "\t\n".join(words[:13])),
        (22, " ".join(words[:12])),
        (23, PASSAGE.upper()),
        (24, f"{random_text(30, 3)} " * 3),
        *[(25, random_text(40, 4))] * 2,
        (25, f"{random_text(40, 4)} {PASSAGE}"),
        *[(None, random_text(20, 5)), (26, random_text(20, 5)), (None, PASSAGE)],
        *[(27, "again " * 20), (2**63 - 1, "again " * 3_000)],
        *[
            (28, random_text(60_000, 6)),
            (29, f"{random_text(50_000, 6)} {random_text(20, 7)}"),
        ],
    ]
    assert_matches_reference(documents, records)


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (3, 14)])
def test_hot_anchors_and_small_shards_match_reference(documents, window, vocabulary):
    records = [
        (seed * 37 % 101, random_text(40, seed, vocabulary)) for seed in range(40)
    ]
    records += [
        (200 - n, f"{random_text(4, n)} {random_text(15, 0)} {random_text(4, -n)}")
        for n in range(30)
    ]
    assert_matches_reference(
        documents, records, window, shard_bytes=200, hot_anchor_documents=25
    )


def test_merges_ranges_and_handles_column_name_collisions(documents):
    records = [(1, PASSAGE), (2, f"new {PASSAGE} new {PASSAGE}")]
    result_df = remove_duplicate_substrings(
        documents(records, "repeats", "n_words", "anchors", "doc_key", "found")
    )
    assert collect_rows(
        result_df.filter("doc_id = 2"), "repeats", "n_words", "kept_text", "doc_key"
    ) == [([(1, 61), (62, 122)], 122, "new new", "extra")]


def test_repeated_passages_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        repeated_passages(spark, sample_dir), sample_dir, REPEATED_PASSAGES_SQL
    )
