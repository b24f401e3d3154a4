"""Stored token matrices round-trip every document and include correct segment metadata."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from aislestats.llm.jobs import token_export
from aislestats.llm.token_matrices import (
    best_fit_decreasing,
    load_array,
    unpack_pieces,
    write_token_matrices,
)
from aislestats.llm.tokens import DocumentEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, read_rows, tokenizer
from tests.support import collect_rows


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_best_fit_decreasing_matches_linear_scan(lengths, capacity):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in expected if used + length <= capacity), default=0
        )
        if best_fit:
            expected.remove(best_fit)
        expected.append(best_fit + length)

    sequence_lengths = Counter()
    for sequence, offset, length in sorted(
        zip(*best_fit_decreasing(lengths, capacity), lengths)
    ):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths.values()) == sorted(expected)


def test_exported_files_decode_to_documents_without_spark(spark, sample_dir, tmp_path):
    manifest_df = token_export(spark, sample_dir, output_dir=str(tmp_path))
    pieces_by_doc = defaultdict(dict)
    total_capacity = 0
    for matrix in pq.read_table(tmp_path / "token_matrices").to_pylist():
        ids, positions = load_array(matrix["input_ids"]), load_array(
            matrix["position_ids"]
        )
        segments = list(itertools.pairwise(load_array(matrix["cu_seqlens"]).tolist()))
        assert ids.dtype == np.uint16 and ids.shape == positions.shape == (
            len(ids),
            1024,
        )
        assert positions.ravel().tolist() == [
            n for a, b in segments for n in range(b - a)
        ]
        for piece in matrix["pieces"]:
            flat_offset = piece["row"] * 1024 + piece["offset"]
            assert (flat_offset, flat_offset + piece["length"]) in segments
            pieces_by_doc[piece["doc_id"]][piece["start"]] = ids.ravel()[flat_offset:][
                : piece["length"]
            ]
        total_capacity += ids.size

    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        *ids, eos_id = np.concatenate(
            [part for _, part in sorted(pieces_by_doc[doc_id].items())]
        ).tolist()
        assert eos_id == 2 and tokenizer().decode(ids) == text
    stored_pieces = [
        (doc_id, *entry)
        for doc_id, parts in pieces_by_doc.items()
        for entry in parts.items()
    ]
    checksums = [
        (doc_id, start, zlib.crc32(ids.astype("<u4")))
        for doc_id, start, ids in stored_pieces
    ]
    assert collect_rows(manifest_df, "doc_id", "start", "ids_crc32") == sorted(
        checksums
    )
    assert sum(len(ids) for _, _, ids in stored_pieces) >= 0.99 * total_capacity


@pytest.mark.usefixtures("tiny_batches")
def test_edge_case_and_duplicate_rows_round_trip_with_small_shards(documents, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS * 5),
        (None, "twice"),
        (None, "twice"),
        (99, random_text(20_000, 1)),
    ]
    docs_df = documents(records, "pieces", "matrix_id", "row")
    encoder = DocumentEncoder()
    path = str(tmp_path / "matrices")
    matrices_df = write_token_matrices(
        docs_df, path, encoder, capacity=300, matrix_rows=3, shard_tokens=20
    )
    expected_df = tokenize_into_pieces(docs_df, encoder, capacity=300)
    assert collect_rows(
        unpack_pieces(matrices_df), *expected_df.columns
    ) == collect_rows(expected_df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_matrices(docs_df, path, encoder)
