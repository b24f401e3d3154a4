"""Word-by-word encoding produces the same token IDs as calling the tokenizer directly."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislestats.llm import tokens
from aislestats.llm.tokens import DocumentEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, token_ids
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u180e.,'é和—1",
    " ",
    "a",
    "The",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder()


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, texts):
    assert encode_to_lists(encoder, texts) == list(map(token_ids, texts))


def test_trailing_whitespace_is_encoded_independently_of_next_text(encoder):
    texts = ["", "\n\n", "0", "The end.\n\n", "", "Next", " ", "a."]
    assert encode_to_lists(encoder, texts) == list(map(token_ids, texts))


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5_000)
    small_cache_encoder = DocumentEncoder()
    for text in [random_text(100, seed, vocabulary=500) for seed in range(5)]:
        assert encode_to_lists(small_cache_encoder, [text]) == [token_ids(text)]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    tokenizer_file = "word_bpe_49k.json"
    texts = ["Hello,  World. It's", ""]
    fallback_encoder = DocumentEncoder(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    assert encode_to_lists(fallback_encoder, texts) == [
        token_ids(text, tokenizer_file) for text in texts
    ]


def test_only_first_piece_of_long_document_is_partial(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        random_text(30_000, 1),
        "x" * 50_000,
    ]
    pieces = collect_rows(
        tokenize_into_pieces(
            documents(enumerate(texts), "ids", "length"), DocumentEncoder()
        )
    )
    for doc_id, ids in enumerate(map(token_ids, texts)):
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        assert [piece[1:] for piece in pieces if piece[0] == doc_id] == [
            (piece_index, start, end - start, np.array(ids[start:end], "<u4").tobytes())
            for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
