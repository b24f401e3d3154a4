"""Count pairwise co-occurrences in large groups, tile by tile, without shuffling any pairs.

Members are partitioned into blocks by numeric ID, and each pair of blocks forms a tile. A tile's
task receives two member lists for every group with members in both blocks. It counts their pairs in
memory and returns only the required ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, expr

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PAIRS_PER_CHUNK = 1 << 21
_TILE_KEYS = ["block", "other_block"]


def count_overlaps(
    memberships: DataFrame,
    requested_pairs: DataFrame,
    best: int | None,
    block_size: int,
) -> DataFrame:
    """Count the groups ``shared`` by selected pairs with ``member`` <= ``other``.

    ``memberships`` must have distinct (``group_id``, ``member``) rows, with ``member`` below 2^31.
    The result includes all ``requested_pairs`` that share a group. Of the pairs that share two or
    more, it includes at least each member's top ``best``, or all if ``best`` is None. Ties go to
    the smallest partner ID.
    """
    member_lists = memberships.groupBy(
        "group_id", expr(f"member DIV {block_size} AS block")
    ).agg(collect_list("member").alias("members"))
    other_lists = member_lists.selectExpr(
        "group_id", "block AS other_block", "members AS others"
    )
    tiles = member_lists.drop("members").join(other_lists.drop("others"), "group_id")
    groups = (
        tiles.filter("block <= other_block")
        .join(member_lists, ["group_id", "block"])
        .join(other_lists, ["group_id", "other_block"])
        .selectExpr(*_TILE_KEYS, "members", "others", "0 AS is_question")
    )
    requests = (
        requested_pairs.groupBy(
            "member", expr(f"other DIV {block_size} AS other_block")
        )
        .agg(collect_set("other").alias("others"))
        .selectExpr(
            f"member DIV {block_size}", "other_block", "array(member)", "others", "1"
        )
    )
    # The work far exceeds the input size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        groups.union(requests)
        .repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(
            partial(_count_tiles, best=best),
            "member bigint, other bigint, shared bigint",
        )
    )


def _count_tiles(
    batches: Iterator[pa.RecordBatch], best: int | None
) -> Iterator[pa.RecordBatch]:
    """Count pairs per tile, each packed into an int64: member, other and a low request-flag bit."""
    codes = counts = np.empty(0, np.int64)
    for chunk, ends_tile in _iter_chunks(batches):
        new_codes, new_counts = np.unique(_encode_pairs(chunk), return_counts=True)
        codes = np.concatenate([codes, new_codes])
        counts = np.concatenate([counts, new_counts])
        order = codes.argsort(kind="stable")
        run_starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        codes = codes[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        if ends_tile:
            yield _select_pairs(codes, counts, best)
            codes = counts = np.empty(0, np.int64)
    yield _select_pairs(codes, counts, best)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield row chunks with a bounded pair count, and whether each is known to end a tile."""
    last_tile = None
    for batch in filter(len, batches):
        tiles = batch["block"].to_numpy() << 32 | batch["other_block"].to_numpy()
        if tiles[0] != last_tile:
            yield batch[:0], True
        sizes = [
            batch[side].value_lengths().to_numpy() for side in ("members", "others")
        ]
        pair_cumsum = np.cumsum(np.multiply(*sizes, dtype=np.int64))
        start, last_tile = 0, tiles[-1]
        while start < len(batch):
            end = np.searchsorted(
                pair_cumsum, pair_cumsum[start] + _MAX_PAIRS_PER_CHUNK, "right"
            )
            tile_start = np.searchsorted(tiles, tiles[min(end, len(batch) - 1)])
            ends_tile = tile_start > start
            end = tile_start if ends_tile else end
            yield batch[start:end], ends_tile
            start = end


def _encode_pairs(chunk: pa.RecordBatch) -> np.ndarray:
    row_idx = np.repeat(
        np.arange(len(chunk)), chunk["members"].value_lengths().to_numpy()
    )
    members = (
        chunk["members"].flatten().to_numpy() << 32
        | chunk["is_question"].to_numpy()[row_idx]
    )
    others = chunk["others"].take(row_idx)
    return (
        np.repeat(members, others.value_lengths().to_numpy())
        | others.flatten().to_numpy() << 1
    )


def _select_pairs(
    codes: np.ndarray, counts: np.ndarray, best: int | None
) -> pa.RecordBatch:
    is_requested = np.diff(codes, append=-1) == 1
    indices = np.flatnonzero((codes & 1 == 0) & (is_requested | (counts >= 2)))
    members = codes[indices] >> 32
    others = (codes[indices] & 0xFFFFFFFF) >> 1
    shared = counts[indices]
    is_selected = is_requested[indices] | (best is None)
    if best is not None:
        positions = np.arange(len(indices))
        for side in (members, others):
            order = (side << 32 | (0xFFFFFFFF - shared)).argsort(kind="stable")
            ranks = positions - np.maximum.accumulate(
                positions * (np.diff(side[order], prepend=-1) > 0)
            )
            is_selected[order[ranks < best]] = True
    pairs = pa.record_batch({"member": members, "other": others, "shared": shared})
    return pairs.filter(is_selected & (members <= others))
