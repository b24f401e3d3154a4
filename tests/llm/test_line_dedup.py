"""Test line deduplication against an in-memory reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from aislestats.llm.jobs import common_lines
from aislestats.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from aislestats.llm.plain_sql import COMMON_LINES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    random_text,
)
from tests.support import sort_rows, collect_rows


def reference_line_dedup(records, min_documents, keep_first):
    def normalize_lines(text):
        return [line.strip(" \t\r\x0b\x0c") for line in ascii_lower(text).split("\n")]

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text in sort_rows(records):
        for position, key in enumerate(normalize_lines(text)):
            docs_by_line[key].add((doc_id, text))
            first_occurrence.setdefault(key, (doc_id, position))
    for doc_id, text in records:
        keep_mask = [
            not key
            or len(docs_by_line[key]) < min_documents
            or (keep_first and first_occurrence[key] == (doc_id, position))
            for position, key in enumerate(normalize_lines(text))
        ]
        kept_lines = [
            line for line, keep in zip((text or "").split("\n"), keep_mask) if keep
        ]
        yield doc_id, len(keep_mask), len(keep_mask) - len(kept_lines), "\n".join(
            kept_lines
        )


def assert_matches_reference(docs, records, min_documents=10, keep_first=False):
    actual = apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))
    expected = sort_rows(reference_line_dedup(records, min_documents, keep_first))
    assert (
        collect_rows(actual, "doc_id", "n_lines", "n_dropped", "kept_text") == expected
    )


def test_removes_lines_shared_by_at_least_ten_documents(documents):
    records = [(n, f"Ten\n\nnine\nnine\nÉ\nown {n}\n") for n in range(10, 19)]
    records += [
        records[0],
        (None, " \tTEN\r"),
        (20, "é\nten\u00a0"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    records += [(21, "".join(f"line {n}\nten\n" for n in range(30_000)))]
    extra_columns = ["line", "position", "doc_key", "keep_bitmap", "n_lines", "docs"]
    assert_matches_reference(documents(records, *extra_columns), records)


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (40, False), (1, True)]
)
def test_deduplicates_lines_across_batches_and_range_partitions(
    documents, min_documents, keep_first
):
    texts = [
        f"{random_text(6, n, vocabulary=30)} hot{' warm' * (n % 3)} hot"
        for n in range(50)
    ]
    records = [(n * 7 % 50, text.replace(" ", "\n")) for n, text in enumerate(texts)]
    assert_matches_reference(documents(records), records, min_documents, keep_first)


def test_bitmaps_store_only_boundaries_of_dropped_runs(documents):
    docs = documents([(1, "a\nb\nx\ny\nx\nc\ny"), (2, "x\ny"), (3, "d")])
    assert collect_rows(build_keep_bitmaps(docs, 2), "doc_id", "keep_bitmap") == [
        (1, [2, 5, 6, 7]),
        (2, [0, 2]),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        common_lines(spark, sample_dir), sample_dir, COMMON_LINES_SQL
    )
