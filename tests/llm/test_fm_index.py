"""Test the FM-index data structures against brute-force scans."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aislestats.llm.batches import sizes_to_bounds
from aislestats.llm.fm_index import BitVector, PhraseIndex, PrecedenceIndex, WaveletTree

TEXTS = st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=6)
quick_settings = settings(max_examples=100, deadline=None, database=None)


def concat_texts(texts):
    return np.array(sum(texts, []), np.int32), sizes_to_bounds(list(map(len, texts)))


def find_occurrences(phrase, text):
    return [pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase]


def test_bit_vector_rank_at_word_boundaries():
    for size in (0, 1, 63, 64, 65, 128):
        bits = np.arange(size) % 3 != 1
        assert (
            BitVector(bits).rank(np.arange(size + 1)).tolist()
            == sizes_to_bounds(bits).tolist()
        )


@quick_settings
@given(st.lists(st.integers(0, 300), min_size=1, max_size=200))
def test_wavelet_tree_positions_match_stable_sort(symbols):
    symbols, positions = np.array(symbols), np.arange(len(symbols))
    expected = np.argsort(np.argsort(symbols, kind="stable")).tolist()
    assert WaveletTree(symbols).sorted_place(positions).tolist() == expected
    assert WaveletTree(symbols).sorted_rank(symbols, positions).tolist() == expected


@quick_settings
@given(TEXTS, st.integers(1, 4), st.integers(1, 9))
def test_locates_all_occurrences_within_text_boundaries(texts, size, sample_interval):
    ids, bounds = concat_texts(texts)
    index = PhraseIndex(ids, bounds, sample_interval)
    starts = np.arange(0, len(ids) - size + 1, 3)
    for start, (low, high) in zip(
        starts, index.search(ids, starts, np.full(len(starts), size)).T
    ):
        phrase = ids[start : start + size].tolist()
        expected = [
            offset + pos
            for offset, text in zip(bounds, texts)
            for pos in find_occurrences(phrase, text)
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@quick_settings
@given(TEXTS, st.randoms())
def test_matching_statistics_only_use_texts_with_lower_owner_ids(texts, rng):
    owners = np.array([rng.randrange(-1, 3) for _ in texts])

    def longest_match_length(suffix, owner):
        earlier_texts = [
            text for text, other_owner in zip(texts, owners) if other_owner < owner
        ]
        sizes = range(1, len(suffix) + 1)
        return sum(
            any(find_occurrences(suffix[:size], text) for text in earlier_texts)
            for size in sizes
        )

    expected = [
        longest_match_length(t[pos:], owner)
        for t, owner in zip(texts, owners)
        for pos in range(len(t))
    ]
    index = PrecedenceIndex(*concat_texts(texts), owners)
    assert index.matching_statistics(*concat_texts(texts), owners).tolist() == expected
