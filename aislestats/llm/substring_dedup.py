"""Cross-document substring deduplication using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. The
*anchor* (minimizer) of a sliding window of words is the minimum hash of the shorter n-grams inside
it, so identical windows have the same anchor. Documents are split into overlapping passages with
one anchor each, and passages are partitioned by anchor, which co-locates all windows that could
match. Passages whose anchor occurs in only one document are not shuffled.

Hashes are used only for partitioning. Within a shard, duplicates are detected from matching
statistics over the actual words, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, collect_set, count, struct

from aislestats.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    sizes_to_bounds,
    ranges_to_mask,
    hash_binary_values,
    is_non_whitespace,
    flatten_to_bytes,
    flatten_span_offsets,
    to_list_array,
    bounds_to_group_ids,
    concat_ranges,
    to_struct_array,
    is_run_start,
    find_runs,
    split_words,
    iter_text_slices,
)
from aislestats.llm.fm_index import PrecedenceIndex
from aislestats.llm.frames import (
    join_document_results,
    document_key,
    null_to_empty,
    with_struct_fields,
)
from aislestats.operators.skew import salted_join
from aislestats.storage.workspace import materialize

WINDOW_WORDS = 13
SHARD_BYTES = 2 << 20
HOT_ANCHOR_DOCUMENTS = 5_000

_ANCHOR_MASK = np.uint64((1 << 48) - 1)
_WINDOWS_PER_PASSAGE = 16
_UNSALTED_COPIES = 4
_SAMPLED_DOCUMENTS_PER_HOT_ANCHOR = 50

_PASSAGES_SCHEMA = (
    "route bigint, doc_id bigint, doc_key bigint, passage binary, starts array<int>"
)
_REPEATS_SCHEMA = "doc_id bigint, doc_key bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "n_words bigint, repeats array<struct<start:bigint,end:bigint>>, kept_text string"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor_documents: int = HOT_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Remove spans of ``window`` or more words that also occur in a document with a smaller id.

    Adds ``repeats`` (merged, zero-based ``[start, end)`` ranges of removed words), ``n_words`` and
    ``kept_text`` (the remaining words, joined by single spaces). Existing columns with those names
    are overwritten; others pass through. Words are split on ASCII whitespace and compared without
    normalization. ``shard_bytes`` and ``hot_anchor_documents`` affect shard sizes, not the result.

    A null or empty text has no words. Rows with the same id are not deduplicated against each
    other, so duplicate rows get identical results. Rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    input_columns = [col("doc_id").cast("bigint"), null_to_empty("text").alias("text")]
    anchors = _find_shared_anchors(
        docs.select(*input_columns), window, hot_anchor_documents
    )
    repeats = (
        join_document_results(docs.select("doc_id", "text"), anchors, "anchors")
        .select(*input_columns, document_key().alias("doc_key"), "anchors")
        .mapInArrow(partial(_extract_passages, window=window), _PASSAGES_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(
            partial(_find_repeats, window=window, shard_bytes=shard_bytes),
            _REPEATS_SCHEMA,
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("doc_key", "start", "end")).alias("repeats"))
    )
    result = arrow_udf(_remove_repeats_from_batch, _RESULT_SCHEMA)(
        null_to_empty("text"), document_key(), "repeats"
    )
    return with_struct_fields(
        join_document_results(docs, repeats, "repeats"),
        result,
        "repeats",
        "n_words",
        "kept_text",
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, hot_threshold: int
) -> DataFrame:
    """Return the ``anchors`` each document shares with other documents, each with a ``hot`` flag.

    Hot anchors are estimated from a sample. The flag affects partitioning, not which windows match.
    """
    doc_anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window),
        "anchor bigint, doc_id bigint, salt bigint",
    )
    shared_anchors = materialize(
        doc_anchors.withColumn(
            "holders", count("*").over(Window.partitionBy("anchor", "salt"))
        )
        .filter("holders > 1 OR salt > 0")
        .select("anchor", "doc_id")
    )
    fraction = min(1.0, _SAMPLED_DOCUMENTS_PER_HOT_ANCHOR / hot_threshold)
    is_hot = (count("*") > fraction * hot_threshold).alias("hot")
    hot_anchors = (
        shared_anchors.sample(fraction, seed=0)
        .groupBy("anchor")
        .agg(is_hot)
        .filter("hot")
    )
    flagged_anchors = salted_join(
        shared_anchors, materialize(hot_anchors), ["anchor"], "left"
    ).fillna({"hot": False})
    return flagged_anchors.groupBy("doc_id").agg(
        collect_set(struct("anchor", "hot")).alias("anchors")
    )


class _Windows:
    """Sliding windows over a batch, each with its ``row``, ``first`` word index and ``anchor``."""

    def __init__(self, docs: pa.RecordBatch, window: int) -> None:
        self.content, self.words = _tokenize_on_whitespace(docs["text"])
        self._hashes = hash_binary_values(self.words.spellings)[self.words.ids]
        window_counts = np.maximum(np.diff(self.words.bounds) - window + 1, 0)
        self.row = bounds_to_group_ids(sizes_to_bounds(window_counts))
        self.first = concat_ranges(self.words.bounds[:-1], window_counts)

        ngram_size = max(window // 2, 1)
        min_hashes = self.run_hashes(ngram_size)
        for _ in range(window - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        self.anchor = (min_hashes[self.first] & _ANCHOR_MASK).view(np.int64)

    def run_hashes(self, length: int) -> np.ndarray:
        """Return the hash of the ``length``-word n-gram starting at each word."""
        hashes = self._hashes
        for offset in range(1, length):
            hashes = hashes[:-1] * HASH_MULTIPLIER + self._hashes[offset:]
        return hashes


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct anchors of each document.

    Two documents are enough to show that an anchor is shared, so any further documents with that
    anchor in a slice get a non-zero ``salt`` to avoid shuffle skew.
    """
    for docs in _iter_slices_with_ids(batches):
        windows = _Windows(docs, window)
        run_starts = np.flatnonzero(is_run_start(windows.anchor, windows.row))
        run_starts = run_starts[windows.anchor[run_starts].argsort(kind="stable")]
        run_starts = run_starts[
            is_run_start(windows.anchor[run_starts], windows.row[run_starts])
        ]
        anchors = windows.anchor[run_starts]
        positions = np.arange(len(run_starts))
        rank_in_anchor = positions - np.maximum.accumulate(
            positions * is_run_start(anchors)
        )
        doc_ids = docs["doc_id"].to_numpy()[windows.row[run_starts]]
        salts = np.where(rank_in_anchor < 2, 0, 1 + doc_ids % 1_000_003)
        yield pa.record_batch({"anchor": anchors, "doc_id": doc_ids, "salt": salts})


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield passages made of consecutive windows with the same shared anchor.

    Windows with a hot anchor are partitioned individually by their own hash.
    """
    for docs in _iter_slices_with_ids(
        batch.filter(batch["anchors"].is_valid()) for batch in batches
    ):
        windows = _Windows(docs, window)
        anchors = docs["anchors"].flatten()
        anchor_indices = (
            pc.index_in(windows.anchor, anchors.field("anchor"))
            .fill_null(-1)
            .to_numpy()
        )
        candidates = np.flatnonzero(anchor_indices >= 0)
        first_word = windows.first[candidates]
        row = windows.row[candidates]
        route = windows.anchor[candidates]
        is_hot = anchors.field("hot").to_numpy(zero_copy_only=False)[
            anchor_indices[candidates]
        ]
        route[is_hot] = windows.run_hashes(window)[first_word[is_hot]].view(np.int64)

        positions = np.arange(len(candidates))
        run_offsets = positions - np.maximum.accumulate(
            positions * is_run_start(route, row, first_word - positions)
        )
        passage_starts = np.flatnonzero(run_offsets % _WINDOWS_PER_PASSAGE == 0)
        first_word = first_word[passage_starts]
        row = row[passage_starts]
        last_word = (
            first_word + np.diff(passage_starts, append=len(candidates)) + window - 2
        )
        content, words = windows.content.tobytes(), windows.words
        byte_ranges = zip(
            words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
        passages = {
            "route": route[passage_starts],
            "doc_id": docs["doc_id"].take(row),
            "doc_key": docs["doc_key"].take(row),
            "passage": pa.array(
                [content[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }
        yield from _salt_duplicate_passages(
            _group_passages_by_document(
                pa.record_batch(passages), row, first_word - words.bounds[row]
            )
        )


def _group_passages_by_document(
    passages: pa.RecordBatch, doc_indices: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate passages within each document, collecting their word offsets in ``starts``."""
    passage_ids = passages["passage"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((passage_ids, doc_indices))
    group_starts = np.flatnonzero(is_run_start(passage_ids[order], doc_indices[order]))
    start_lists = to_list_array(
        starts[order].astype(np.int32), np.append(group_starts, len(order))
    )
    return passages.take(order[group_starts]).append_column("starts", start_lists)


def _salt_duplicate_passages(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Salt the partition key of heavily duplicated passages to reduce skew.

    Later copies only need to match the first occurrence, which is emitted under both keys.
    """
    doc_ids = passages["doc_id"].to_numpy()
    first_rows = _find_first_occurrences(passages)
    needs_salt = np.bincount(first_rows)[first_rows] > _UNSALTED_COPIES
    salted_routes = (
        passages["route"].to_numpy() ^ passages["doc_key"].to_numpy()[first_rows]
    )
    yield passages.filter(~needs_salt | (doc_ids == doc_ids[first_rows]))
    yield passages.set_column(0, "route", pa.array(salted_routes)).filter(needs_salt)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's distinct passages and yield all matches of at least ``window`` words."""
    for shard in _iter_shards(batches, shard_bytes):
        _, words = _tokenize_on_whitespace(shard["passage"])
        doc_ids = shard["doc_id"].to_numpy()
        distinct_rows = np.unique(_find_first_occurrences(shard))
        word_counts = np.diff(words.bounds)[distinct_rows]
        indexed_words = words.ids[
            concat_ranges(words.bounds[distinct_rows], word_counts)
        ]
        index = PrecedenceIndex(
            indexed_words, sizes_to_bounds(word_counts), doc_ids[distinct_rows]
        )

        match_lengths = index.matching_statistics(words.ids, words.bounds, doc_ids)
        maximal_matches = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        row = np.searchsorted(words.bounds, maximal_matches, "right") - 1
        passage_starts = shard["starts"].take(row)
        match_indices = passage_starts.value_parent_indices().to_numpy()
        repeat_starts = (
            passage_starts.flatten().to_numpy()
            + (maximal_matches - words.bounds[row])[match_indices]
        )
        repeats = shard.select(["doc_id", "doc_key"]).take(row[match_indices])
        repeats = repeats.append_column("start", pa.array(repeat_starts))
        yield repeats.append_column(
            "end",
            pa.array(repeat_starts + match_lengths[maximal_matches[match_indices]]),
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages, sorted by ``route`` and ``doc_id``, into shards.

    A route can span shards, so the distinct passages of the last route carry over to the next one.
    """
    carryover = []
    for batch in batches:
        for rows in iter_text_slices(batch["passage"], shard_bytes):
            shard = pa.concat_batches([*carryover, batch[rows]])
            yield shard
            last_route = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
            carryover = [
                last_route.take(np.unique(_find_first_occurrences(last_route)))
            ]


def _find_first_occurrences(passages: pa.RecordBatch) -> np.ndarray:
    """Map each row to the index of the row with the same passage and the smallest ``doc_id``."""
    passage_ids = passages["passage"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((passages["doc_id"].to_numpy(), passage_ids))
    return order[is_run_start(passage_ids[order])][passage_ids]


def _remove_repeats_from_batch(
    texts: pa.Array, doc_keys: pa.Array, repeats: pa.Array
) -> pa.Array:
    results = [
        _remove_repeats_from_slice(texts[rows], doc_keys[rows], repeats[rows])
        for rows in iter_text_slices(texts)
    ]
    return pa.concat_arrays(results)


def _remove_repeats_from_slice(
    texts: pa.Array, doc_keys: pa.Array, repeats: pa.Array
) -> pa.Array:
    """Remove each text's ``repeats``, using ``doc_keys`` to distinguish texts with the same id."""
    _, words = _tokenize_on_whitespace(texts)
    repeat_counts = repeats.value_lengths().fill_null(0).to_numpy()
    matches_key = repeats.flatten().field("doc_key").to_numpy() == np.repeat(
        doc_keys.to_numpy(), repeat_counts
    )
    starts, ends = (
        flatten_span_offsets(repeats, field, words.bounds)[matches_key]
        for field in ("start", "end")
    )
    is_repeat = ranges_to_mask(starts, ends, len(words.ids))
    merged = find_runs(is_repeat, words.bounds)
    doc_offsets = words.bounds[bounds_to_group_ids(merged.bounds)]
    kept_words = to_list_array(
        words.spellings.take(words.ids[~is_repeat]),
        sizes_to_bounds(~is_repeat)[words.bounds],
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        repeats=to_list_array(
            to_struct_array(
                start=merged.starts - doc_offsets, end=merged.ends - doc_offsets
            ),
            merged.bounds,
        ),
        kept_text=pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        ),
    )


def _iter_slices_with_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            docs = batch[rows]
            yield docs.filter(docs["doc_id"].is_valid())


def _tokenize_on_whitespace(texts: pa.Array) -> tuple[np.ndarray, TokenizedTexts]:
    content, bounds = flatten_to_bytes(texts)
    return content, split_words(content, bounds, is_non_whitespace(content))
