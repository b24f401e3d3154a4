"""Test benchmark leak detection against a brute-force n-gram search."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit

from aislestats.llm.decontamination import find_leaks, remove_leaks
from aislestats.llm.jobs import benchmark_leaks
from aislestats.llm.plain_sql import BENCHMARK_LEAKS_SQL
from aislestats.operators.bounded import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    random_text,
)
from tests.support import sort_rows, collect_rows

QUESTION = random_text(25, 1)


@pytest.fixture
def benchmark(spark):
    return lambda *items: create_small_dataframe(
        spark, items, "item_id bigint, text string"
    )


def brute_force_search(records, items, ngram_size):
    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in records):
        candidates = (
            (start, words[start : start + n])
            for start in range(len(words))
            for n in range(1, ngram_size + 1)
        )
        matches = [
            (start, ngram) for start, ngram in candidates if ngram in ngram_index
        ]
        matched_positions = sorted(
            {start + offset for start, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = {
            item_id for _, ngram in matches for item_id in ngram_index[ngram]
        } - {None}
        yield doc_id, len(words), matched_positions, sorted(map(str, item_ids))


def summarise_matches(leaks_df):
    positions_expr = "flatten(transform(leaks, span -> sequence(span.start_word, span.end_word - 1)))"
    return collect_rows(
        leaks_df.selectExpr("doc_id", "n_words", positions_expr, "item_ids")
    )


def test_finds_injected_phrases_among_edge_case_rows(documents, benchmark):
    words = QUESTION.split()
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (3, "Élan, vital!"),
        (None, "no id"),
    ]
    items += [(4, None), (5, "?!"), (6, "again " * 30)]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"Start: {'-'.join(words[3:13]).upper()}.")] * 2,
        (11, " ".join(words[:9])),
        (12, " ".join(words[9:])),
        (13, "élan vital, but Élan VITAL and no id"),
        (14, "again " * 5_000),
        (15, f"{random_text(50_000, 2)} {QUESTION}"),
    ]
    leaks_df = find_leaks(documents(records), benchmark(*items))
    assert summarise_matches(leaks_df) == sort_rows(
        brute_force_search(records, items, 10)
    )


def test_matches_brute_force_with_small_shards_and_multiple_blocks(
    documents, benchmark
):
    records = [(doc_id, random_text(60, doc_id, vocabulary=4)) for doc_id in range(30)]
    items = [
        (item_id, random_text(3 + item_id, -item_id, vocabulary=4))
        for item_id in range(6)
    ]
    leaks_df = find_leaks(
        documents(records), benchmark(*items), 4, shard_bytes=400, block_bytes=40
    )
    assert summarise_matches(leaks_df) == sort_rows(
        brute_force_search(records, items, 4)
    )


def test_leak_spans_use_code_point_offsets(documents, benchmark):
    records = [(1, "é"), (2, f"é\N{HERB} ({QUESTION}) 和 {QUESTION}!"), (3, None)]
    docs = documents(records, "leaks", "item_ids", "n_words", "item_id").coalesce(1)
    leaks_df = find_leaks(docs, benchmark((1, QUESTION)).withColumn("size", lit(0)))
    cleaned_df = leaks_df.select(
        "doc_id", remove_leaks(col("text"), col("leaks")), "item_id"
    )
    assert [row[1:] for row in collect_rows(cleaned_df)] == [
        (text, "extra") for text in ("é", "é\N{HERB} () 和 !", None)
    ]


def test_empty_benchmark_produces_no_leaks(documents, benchmark):
    assert summarise_matches(find_leaks(documents([(1, "a b")]), benchmark())) == [
        (1, 2, [], [])
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        benchmark_leaks(spark, sample_dir), sample_dir, BENCHMARK_LEAKS_SQL
    )
