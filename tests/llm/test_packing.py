"""Test that sequence packing is lossless, contiguous and near-optimal in sequence count."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislestats.llm.jobs import packed_sequences
from aislestats.llm.packing import pack_pieces
from aislestats.llm.packing_plan import (
    pack_best_fit,
    build_linear_groups,
    plan_sequences,
)
from aislestats.operators.bounded import create_small_dataframe
from tests.llm.corpus import read_rows, token_ids
from tests.support import collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def assert_valid_plan(layouts, histogram, capacity):
    planned_counts = Counter()
    for layout, count in layouts.items():
        assert count > 0 and 0 < sum(layout) <= capacity
        for length in layout:
            planned_counts[length] += count
    assert planned_counts == histogram


def sequence_lengths(packed_df, capacity):
    tokens_per_sequence = Counter()
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert (
            offset == tokens_per_sequence[sequence_id] and offset + length <= capacity
        )
        tokens_per_sequence[sequence_id] += length
    return tokens_per_sequence


def test_groups_have_equal_cardinality():
    groups = build_linear_groups({90: 1, 80: 2, 70: 2, 60: 1}, size_groups=3)
    assert groups == [{90: 1, 80: 1}, {80: 1, 70: 1}, {70: 1, 60: 1}]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_assigns_every_piece_exactly_once(histogram, size_groups, small_share):
    assert_valid_plan(
        plan_sequences(histogram, 60, size_groups, small_share), histogram, 60
    )


def test_configuration_plan_beats_best_fit_on_its_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1_200}
    assert pack_best_fit({}, histogram, 1_000).total() == 1_100
    assert plan_sequences(histogram, 1_000, small_share=0.1).total() == 900


def test_plan_for_billions_of_pieces_is_within_half_percent_of_optimal():
    lengths = np.random.default_rng(0).lognormal(6, 1, 50_000).astype(int) % 1024 + 1
    histogram = {length: n * 10**6 for length, n in Counter(lengths.tolist()).items()}
    layouts = plan_sequences(histogram, 1024)
    assert_valid_plan(layouts, histogram, 1024)
    assert (
        layouts.total() <= 1.005 * lengths.sum() * 10**6 / 1024
        and len(layouts) < 10_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_lengths_duplicates_and_column_collisions(spark):
    records = [(n, 0, 3 if n % 3 else n % 10 + 1) for n in range(200)] + [
        (None, 0, 7)
    ] * 5
    extra_columns = [
        f"'extra' AS {name}" for name in ("offset", "position", "size", "row", "draw")
    ]
    packed_df = pack_pieces(
        create_small_dataframe(spark, records, PIECES_SCHEMA).selectExpr(
            "*", *extra_columns
        ),
        capacity=10,
    )
    assert Counter(collect_rows(packed_df, "doc_id", "piece", "length")) == Counter(
        records
    )
    assert sequence_lengths(packed_df, 10) and packed_df.first().position == "extra"


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            create_small_dataframe(spark, [(1, 0, length)], PIECES_SCHEMA), capacity=10
        )


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    packed_df = packed_sequences(spark, sample_dir)
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(token_ids(text), "<u4")
        pieces = np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
        expected += [
            (doc_id, n, len(piece), zlib.crc32(piece)) for n, piece in enumerate(pieces)
        ]
    assert collect_rows(packed_df, "doc_id", "piece", "length", "ids_crc32") == sorted(
        expected
    )
    tokens_per_sequence = sequence_lengths(packed_df, 1024)
    assert len(tokens_per_sequence) <= 1.01 * math.ceil(
        tokens_per_sequence.total() / 1024
    )
