"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Only line hashes are shuffled. They are range-partitioned by hash and document, which spreads a hot
key over as many tasks as it needs, and sorted by hash, document and position. Each task streams
through its partition and counts the distinct documents per line. The first and last hash of a
partition may continue in adjacent partitions, so the rows of their first few documents are deferred
to a second pass. The results are aggregated into one compressed bitmap per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from aislestats.llm.batches import is_run_start
from aislestats.llm.frames import (
    ASCII_SPACE,
    ascii_lower,
    join_document_results,
    evaluate_once,
    document_key,
    null_to_empty,
    with_struct_fields,
)
from aislestats.storage.workspace import materialize

MIN_DOCUMENTS = 10

# Two 64-bit hashes, so that even trillions of distinct lines are not expected to collide.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEYS = ["doc_id", "doc_key"]


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and ``keep_bitmap`` for each document with lines to drop.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line found in at least ``min_documents`` documents is dropped from all of
    them, except that ``keep_first`` retains its first occurrence by id and position. Blank lines
    are always kept, and a null or empty text counts as one blank line.

    A document is identified by id and text: duplicate rows count once, and null ids sort first. The
    bitmap is run-length encoded as the zero-based line numbers at which it toggles. The initial
    state is *keep*, so ``[2, 5]`` drops lines 2, 3 and 4.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    hashes = materialize(_hash_lines(docs))
    flagged_schema = hashes.withColumn("set_aside", lit(True)).schema

    def flag_duplicates(partitioned: DataFrame, cut_ends: bool) -> DataFrame:
        ordered = partitioned.sortWithinPartitions(
            *_HASH_COLUMNS, *_DOCUMENT_KEYS, "position"
        )
        options = {
            "min_documents": min_documents,
            "keep_first": keep_first,
            "cut_ends": cut_ends,
        }
        return ordered.mapInArrow(
            partial(_flag_duplicate_lines, **options), flagged_schema
        )

    flagged = materialize(
        flag_duplicates(
            hashes.repartitionByRange(*_HASH_COLUMNS, *_DOCUMENT_KEYS), cut_ends=True
        )
    )
    deferred = flagged.filter("set_aside").drop("set_aside").repartition(*_HASH_COLUMNS)
    return (
        flagged.filter("NOT set_aside")
        .union(flag_duplicates(deferred, cut_ends=False))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            evaluate_once(sort_array(collect_set("position")), _run_boundaries).alias(
                "keep_bitmap"
            )
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (the kept lines, joined by line feeds).

    Also adds each row's ``keep_bitmap``. Existing columns with these four names are overwritten,
    and others pass through. ``kept_text`` is empty if the text is null or every line is dropped.
    """

    def build_result(lines: Column, boundaries: Column) -> Column:
        kept_runs = transform(
            sequence(lit(0), size(boundaries) - 2, lit(2)),
            lambda i: F.slice(
                lines, boundaries[i] + 1, boundaries[i + 1] - boundaries[i]
            ),
        )
        return evaluate_once(
            flatten(kept_runs),
            lambda kept_lines: struct(
                size(lines).cast("bigint").alias("n_lines"),
                (size(lines) - size(kept_lines)).cast("bigint").alias("n_dropped"),
                array_join(kept_lines, "\n").alias("kept_text"),
            ),
        )

    def filter_lines(lines: Column) -> Column:
        boundaries = concat(array(lit(0)), "keep_bitmap", array(size(lines)))
        return evaluate_once(boundaries, partial(build_result, lines))

    with_bitmaps = join_document_results(docs, bitmaps, "keep_bitmap")
    with_bitmaps = with_bitmaps.withColumn(
        "keep_bitmap", coalesce("keep_bitmap", array())
    )
    result = evaluate_once(split(null_to_empty("text"), "\n"), filter_lines)
    return with_struct_fields(with_bitmaps, result, "n_lines", "n_dropped", "kept_text")


def _hash_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(
        col("doc_id").cast("bigint"), document_key().alias("doc_key"), "text"
    )
    lines = posexplode(split(ascii_lower(null_to_empty("text")), "\n")).alias(
        "position", "line"
    )
    normalized_line = btrim("line", lit(ASCII_SPACE))
    return (
        keyed.select(*_DOCUMENT_KEYS, lines)
        .filter(col("line").rlike(f"[^{ASCII_SPACE}]"))
        .select(
            xxhash64(normalized_line),
            xxhash64(lit(1), normalized_line),
            *_DOCUMENT_KEYS,
            "position",
        )
        .toDF(*_HASH_COLUMNS, *_DOCUMENT_KEYS, "position")
    )


def _flag_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
    min_documents: int,
    keep_first: bool,
    cut_ends: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the line occurrences in a sorted partition that should be dropped or deferred.

    With ``cut_ends``, undecided rows at the partition boundaries are flagged as ``set_aside``.
    Occurrences beyond a line's first ``min_documents`` documents are always dropped. Only earlier
    ones are buffered until the hash changes, so a frequent line needs no extra memory.
    """
    pending, at_partition_start = [], cut_ends
    for batch in _append_sentinel_batch(batches):
        rows = pa.concat_batches([*pending, batch])
        is_group_start = is_run_start(
            *(rows[name].to_numpy() for name in _HASH_COLUMNS)
        )
        group_ids = np.cumsum(is_group_start) - 1
        first_in_document = is_group_start | is_run_start(rows["doc_key"].to_numpy())
        running_doc_count = np.cumsum(first_in_document)
        within_threshold = (
            running_doc_count - running_doc_count[is_group_start][group_ids]
            < min_documents
        )
        is_common = (
            np.bincount(group_ids, first_in_document)[group_ids] >= min_documents
        )

        in_last_group = group_ids == group_ids[-1]
        is_pending = within_threshold & in_last_group & (len(batch) > 0)
        is_deferred = within_threshold & (
            (at_partition_start & (group_ids == 0)) | (cut_ends & in_last_group)
        )
        is_dropped = is_common & ~(keep_first & is_group_start)
        flagged = rows.append_column("set_aside", pa.array(is_deferred))
        yield flagged.filter(~is_pending & (is_deferred | is_dropped))
        pending = [rows.filter(is_pending)]
        at_partition_start = at_partition_start and group_ids[-1] == 0


def _append_sentinel_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty batches and, if there were any, an empty end-of-stream sentinel."""
    batch = None
    for batch in filter(len, batches):
        yield batch
    if batch is not None:
        yield batch[:0]


def _run_boundaries(dropped: Column) -> Column:
    """Return the start and exclusive end of each consecutive run in the sorted line numbers."""
    run_starts = F.filter(
        dropped, lambda pos, i: ~get(dropped, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        dropped, lambda pos, i: ~get(dropped, i + 1).eqNullSafe(pos + 1)
    )
    return sort_array(concat(run_starts, transform(run_ends, lambda pos: pos + 1)))
