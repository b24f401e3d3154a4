"""Detect benchmark contamination in training documents, using one FM-index per training shard.

Each task indexes its documents shard by shard, runs a backward search for every benchmark n-gram,
and locates matches with the sampled suffix array. The corpus is never shuffled, and words are
compared exactly, without hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    arrow_udf,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    octet_length,
    sort_array,
    substr,
    when,
    zip_with,
)

from aislestats.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    ranges_to_mask,
    flatten_to_bytes,
    flatten_span_offsets,
    to_list_array,
    bounds_to_group_ids,
    concat_ranges,
    to_struct_array,
    find_runs,
    split_words,
    iter_text_slices,
)
from aislestats.llm.fm_index import PhraseIndex
from aislestats.llm.frames import null_to_empty, broadcast_with_class
from aislestats.operators.ordering import RunningAggregate, with_running_aggregates
from aislestats.storage.workspace import materialize

NGRAM_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20

_LEAKS_TYPE = "array<struct<start_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
_RESULT_SCHEMA = f"n_words bigint, leaks {_LEAKS_TYPE}, item_ids array<string>"


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    phrase_words: int = NGRAM_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find document spans matching ``phrase_words`` consecutive words of a benchmark ``text``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with only A-Z lowercased. A
    non-empty benchmark item with fewer words is matched whole. These columns are added or replaced:

    - ``leaks``: the merged spans of all matches, as 0-based half-open ranges in words
      (``start_word``, ``end_word``) and in code points (``start``, ``end``).
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings.
    - ``n_words``: the document's word count.

    Null or empty text in either input has no words. An item with a null ID produces spans but is
    omitted from ``item_ids``. Documents are processed independently, so duplicate rows and null IDs
    need no special handling. The benchmark is broadcast in blocks of up to ``block_bytes`` plus one
    item, and each block requires one pass over the corpus.
    """
    if phrase_words < 1:
        raise ValueError("phrase_words must be at least 1")
    empty_cols = {
        "leaks": array().cast(_LEAKS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    result_df = docs_df.withColumns(empty_cols)
    for block_id, items in enumerate(_iter_benchmark_blocks(benchmark_df, block_bytes)):
        ngrams_bc = broadcast_with_class(
            docs_df.sparkSession, _BenchmarkNgrams(items, phrase_words)
        )
        result_df = _mark_leaks(
            materialize(result_df) if block_id else result_df, ngrams_bc, shard_bytes
        )
    return result_df


def remove_leaks(text: Column, leaks: Column) -> Column:
    """Remove the ``leaks`` spans from ``text``, as an alternative to dropping the document."""
    starts = concat(array(lit(0)), leaks["end"])
    ends = concat(leaks["start"], array(length(text)))
    parts = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(parts, ""))


class _BenchmarkNgrams:
    """Benchmark n-grams, each stored as its source ``item`` index and a range in word ``ids``."""

    def __init__(self, items: pa.Table, phrase_words: int) -> None:
        words = _split_normalized_words(
            *flatten_to_bytes(items["text"].combine_chunks())
        )
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - phrase_words + 1, word_counts > 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.spellings = words.spellings
        self.ids = words.ids
        self.item = bounds_to_group_ids(sizes_to_bounds(ngram_counts)).astype(np.int32)
        self.starts = concat_ranges(words.bounds[:-1], ngram_counts).astype(np.int32)
        self.sizes = np.minimum(word_counts, phrase_words).astype(np.int32)[self.item]

    def search(self, index: PhraseIndex, vocabulary: pa.Array) -> np.ndarray:
        """Return sorted, distinct matches as (index start row, end row, n-gram size, item)."""
        word_ids = (
            pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )
        oov_cumsum = sizes_to_bounds(word_ids < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self.starts] == oov_cumsum[self.starts + self.sizes]
        )
        low, high = index.search(
            word_ids, self.starts[candidates], self.sizes[candidates]
        )
        results = np.column_stack(
            [low, high, self.sizes[candidates], self.item[candidates]]
        )
        return np.unique(results[low < high], axis=0)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated benchmark items in blocks, or one empty block if there are none."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    sized_df = items_df.distinct().withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text"))
    )
    offsets_df = with_running_aggregates(
        sized_df, [], ["item_id", "text"], end=RunningAggregate("sum", "size")
    )
    block = floor((col("end") - col("size")) / block_bytes)
    blocks_df = materialize(offsets_df.select("item_id", "text", block.alias("block")))
    for block_id in sorted(
        n for (n,) in blocks_df.select("block").distinct().collect()
    ) or [0]:
        yield blocks_df.filter(col("block") == block_id).toArrow()


def _mark_leaks(
    docs_df: DataFrame, ngrams_bc: Broadcast, shard_bytes: int
) -> DataFrame:
    """Merge the matches for one benchmark block into the existing ``leaks`` and ``item_ids``."""

    @arrow_udf(_RESULT_SCHEMA)
    def search_batch(texts: pa.Array, leaks: pa.Array) -> pa.Array:
        shards = iter_text_slices(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[s], leaks[s], ngrams_bc.value) for s in shards]
        )

    result = col("leaks")
    return docs_df.withColumn(
        "leaks", search_batch(null_to_empty("text"), "leaks")
    ).withColumns(
        {
            "leaks": result["leaks"],
            "item_ids": sort_array(
                array_compact(array_union("item_ids", result["item_ids"]))
            ),
            "n_words": result["n_words"],
        }
    )


def _search_shard(
    texts: pa.Array, prior_leaks: pa.Array, ngrams: _BenchmarkNgrams
) -> pa.Array:
    data, bounds = flatten_to_bytes(texts)
    words = _split_normalized_words(data, bounds)
    index = PhraseIndex(words.ids, words.bounds)
    matches = ngrams.search(index, words.spellings)

    # Deduplicate n-grams shared by several items: locate each once and list its items once per doc.
    unique_ngrams, item_offsets, item_counts = np.unique(
        matches[:, :3], axis=0, return_index=True, return_counts=True
    )
    low, high, sizes = unique_ngrams.T
    starts = index.locate(concat_ranges(low, high - low))
    ngram_ids = bounds_to_group_ids(sizes_to_bounds(high - low))
    doc_indices, doc_ngram_ids = np.unique(
        [np.searchsorted(words.bounds, starts, "right") - 1, ngram_ids], axis=1
    )
    items = matches[
        concat_ranges(item_offsets[doc_ngram_ids], item_counts[doc_ngram_ids]), 3
    ]
    doc_indices, items = np.unique(
        [np.repeat(doc_indices, item_counts[doc_ngram_ids]), items], axis=1
    )

    leak_mask = ranges_to_mask(
        np.concatenate(
            [starts, flatten_span_offsets(prior_leaks, "start_word", words.bounds)]
        ),
        np.concatenate(
            [
                starts + sizes[ngram_ids],
                flatten_span_offsets(prior_leaks, "end_word", words.bounds),
            ]
        ),
        len(words.ids),
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        leaks=_merge_leak_spans(leak_mask, words, data, bounds),
        item_ids=to_list_array(
            ngrams.item_ids.take(items),
            np.searchsorted(doc_indices, np.arange(len(bounds))),
        ),
    )


def _merge_leak_spans(
    leak_mask: np.ndarray, words: TokenizedTexts, data: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    merged = find_runs(leak_mask, words.bounds)
    doc_indices = bounds_to_group_ids(merged.bounds)
    spans = to_struct_array(
        start_word=merged.starts - words.bounds[doc_indices],
        end_word=merged.ends - words.bounds[doc_indices],
        start=to_code_point_offsets(words.starts[merged.starts])
        - to_code_point_offsets(bounds[doc_indices]),
        end=to_code_point_offsets(words.ends[merged.ends - 1])
        - to_code_point_offsets(bounds[doc_indices]),
    )
    return to_list_array(spans, merged.bounds)


def _split_normalized_words(data: np.ndarray, bounds: np.ndarray) -> TokenizedTexts:
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    is_digit = (lowered >= ord("0")) & (lowered <= ord("9"))
    return split_words(lowered, bounds, is_letter | is_digit | (lowered >= 0x80))
