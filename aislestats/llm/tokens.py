"""Tokenize documents and split long ones into pieces that fit the maximum sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from aislestats.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    hash_binary_values,
    flatten_to_bytes,
    bounds_to_group_ids,
    iter_text_slices,
)
from aislestats.llm.frames import null_to_empty, broadcast_with_class

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
_CALL_BYTES = 16 << 10

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_AFFIX_OPTIONS = ["continuing_subword_prefix", "end_of_word_suffix"]


class DocumentEncoder:
    """Encodes documents exactly as a ``tokenizers`` file specifies, appending ``end_id`` to each.

    No other special tokens are added, and special token strings in the input are treated as plain
    text. The file is read on the driver, by default from the ``$TOKENIZER_DIR`` directory.

    A plain byte-level BPE always starts a new token at the whitespace before a word, and at a
    comma or period after one. For such tokenizers, texts are split at those boundaries and each
    word's token ids are cached, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(
        self, tokenizer_file: str | None = None, end_id: int = END_OF_DOCUMENT
    ) -> None:
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = path.read_text(encoding="utf-8")
        self._by_word = _splits_at_word_boundaries(json.loads(self._definition))
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._memory = _WordCache()

        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the bounds of each text."""
        ids, bounds = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def pieces(
        self, batches: Iterator[pa.RecordBatch], capacity: int
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize batches of ``doc_id`` and ``text`` into batches with ``PIECES_SCHEMA``."""
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, bounds = self.encode(batch["text"][rows])
                piece_bounds = sizes_to_bounds(-(-np.diff(bounds) // capacity))
                doc_indices = bounds_to_group_ids(piece_bounds)
                piece_indices = np.arange(piece_bounds[-1])
                ends = (
                    bounds[doc_indices + 1]
                    - (piece_bounds[doc_indices + 1] - 1 - piece_indices) * capacity
                )
                split_points = np.concatenate([[0], ends])
                pieces = {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": (piece_indices - piece_bounds[doc_indices]).astype(
                        np.int32
                    ),
                    "start": split_points[:-1] - bounds[doc_indices],
                    "length": np.diff(split_points),
                    "ids": to_binary_array(ids, split_points).cast(pa.binary()),
                }
                yield pa.record_batch(pieces)
                # Arrow would otherwise retain the memory used by old copies of the word cache.
                pa.default_memory_pool().release_unused()

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = True
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(
                encode([text.as_py()], add_special_tokens=False)[0].ids, TOKEN_TYPE
            )
            for text in texts
        ]
        return np.concatenate(
            [np.empty(0, TOKEN_TYPE), *ids_per_text]
        ), sizes_to_bounds(list(map(len, ids_per_text)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, bounds = flatten_to_bytes(texts)
        is_boundary = _is_word_start(content)
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[bounds[bounds > 0] - 1] = False
        is_boundary[_find_boundaries_after_letters(content)] = is_boundary[bounds] = (
            True
        )
        split_points = np.flatnonzero(is_boundary)
        words = to_binary_array(content, split_points).dictionary_encode()
        ids_per_word = self._memory.look_up(words.dictionary, self._encode_words)
        ids, id_bounds = flatten_to_bytes(ids_per_word.take(words.indices))
        return (
            ids.view(TOKEN_TYPE),
            id_bounds[np.searchsorted(split_points, bounds)] // TOKEN_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        content, bounds = flatten_to_bytes(words)
        starts = bounds[:-1]
        can_concatenate = _is_word_start(content)[starts] & (np.diff(bounds) > 1)
        is_batch_start = ~can_concatenate | (
            np.diff(starts // _CALL_BYTES, prepend=-1) > 0
        )
        word_batches = to_binary_array(
            content, np.append(starts[is_batch_start], bounds[-1])
        )
        ids, _ = self._encode_whole(word_batches.cast(pa.large_string()))
        return to_binary_array(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )


def tokenize_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    A document is split only if it exceeds ``capacity`` tokens, and only its first piece may be
    shorter than that. A null or empty text encodes to just the end token. All rows are tokenized,
    including duplicates and those with a null id. Extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_encoder = broadcast_with_class(docs.sparkSession, encoder)
    return select_encoder_inputs(docs).mapInArrow(
        lambda batches: broadcast_encoder.value.pieces(batches, capacity), PIECES_SCHEMA
    )


def select_encoder_inputs(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns in the form the encoder expects."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


class _WordCache:
    """Size-limited cache of token ids by word. It never evicts, as common words appear early."""

    def __init__(self) -> None:
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = hash_binary_values(self._words)
        self._rows = np.zeros(1, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode`` for cache misses.

        Entries are looked up by hash and verified by comparing bytes.
        """
        hashes = hash_binary_values(words)
        order = hashes.argsort()
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        rows[is_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, encode(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._rows = np.insert(self._rows, positions[is_miss], rows[is_miss])
        return ids.take(rows[order.argsort()])


def _is_word_start(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines followed by a byte that cannot start whitespace.

    The mask has one entry per byte, plus one for the end of ``content``.
    """
    space_indices = np.flatnonzero(
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    )
    next_bytes = content[space_indices + 1]
    mask = np.zeros(len(content) + 1, bool)
    mask[space_indices] = (next_bytes > ord(" ")) & ~np.isin(
        next_bytes, _UNICODE_SPACE_LEAD_BYTES, kind="sort"
    )
    return mask


def _find_boundaries_after_letters(content: np.ndarray) -> np.ndarray:
    before_punct = np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(",")))
    return (
        before_punct[
            (content[before_punct] >= ord("a")) & (content[before_punct] <= ord("z"))
        ]
        + 1
    )


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(config["model"].get(option) for option in _AFFIX_OPTIONS)
        and all(token["special"] for token in config.get("added_tokens", []))
    )
