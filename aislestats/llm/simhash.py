"""SimHash near-duplicate detection (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

When split into ``b`` blocks, two fingerprints within Hamming distance ``d`` match on at least
``b - d`` blocks. Fingerprints are therefore bucketed once per combination of that many blocks, and
candidate pairs in each bucket are verified by exact distance. There are no false negatives.

Fingerprints are deduplicated first. Oversized buckets are recursively split the same way on their
varying bits, as long as that reduces comparisons. Buckets that remain oversized are divided into
tiles and spread across tasks. Each task emits only a spanning forest of its matches, so a large
group of near-duplicates never produces a quadratic number of edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from aislestats.llm.batches import (
    sizes_to_bounds,
    is_non_whitespace,
    flatten_to_bytes,
    bounds_to_group_ids,
    concat_ranges,
    find_runs,
    iter_text_slices,
)
from aislestats.llm.frames import document_key, null_to_empty
from aislestats.operators.components import connected_components
from aislestats.operators.skew import HotKeys, salted_join
from aislestats.storage.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1_000

_BITS = 64
_SEED = 42
_TARGET_BUCKET_ROWS = 256


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace with A-Z lowercased. Repeated shingles count each time. A
    text shorter than a shingle is treated as one shingle, and null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashed_slices = (
            _hash_shingles(texts[rows], shingle_words)
            for rows in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(list(itertools.starmap(_majority_bits, hashed_slices)))
        )

    return fingerprints(null_to_empty(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids sort last,
    so ``component_id`` is null only if every id in the group is null. ``is_first`` marks one
    (id, text) pair per group. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            document_key().alias("doc_key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    doc_sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "doc_key")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(doc_sort_key).alias("first"))
    )
    labels = connected_components(
        find_spanning_edges(unique_fingerprints, max_distance)
    )
    labelled = materialize(
        unique_fingerprints.join(
            labels, col("fingerprint") == col("node"), "left"
        ).select(
            "fingerprint", "first", coalesce("label", "fingerprint").alias("label")
        )
    )
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    groups = salted_join(labelled.drop("first"), representatives, ["label"])
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (col("first") == doc_sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, with all columns unchanged."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter("is_first").selectExpr(
        "concat_ws('/', doc_id, doc_key) AS document"
    )
    join_key = concat_ws("/", col("doc_id").cast("bigint"), document_key()).alias(
        "document"
    )
    unique_docs = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return unique_docs.join(representatives.distinct(), "document").select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each near-duplicate component of distinct fingerprints.

    Increasing ``blocks`` produces more, smaller buckets. The default is the smallest count that
    limits random collisions to a few hundred fingerprints per bucket. Neither ``blocks`` nor
    ``tile_rows`` affects the connected components.
    """
    if not 0 <= max_distance < _BITS or not max_distance < (blocks or _BITS) <= _BITS:
        raise ValueError("expected 0 <= max_distance < blocks <= 64")
    masks = block_masks(
        blocks or choose_block_count(fingerprints.count(), max_distance), max_distance
    )
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    leaf_entries = reduce(
        DataFrame.unionByName, _iter_leaf_buckets(entries, max_distance, tile_rows)
    )

    # Each pair of shards in a bucket maps to one tile. Fully sorting the rows ensures that a
    # retried task emits the same spanning forest.
    n_shards = coalesce(ceil(col("size") / tile_rows), lit(1))
    shard = pmod(xxhash64("fingerprint"), n_shards)
    other_shard = col("other")
    tile = xxhash64("bucket", least(shard, other_shard), greatest(shard, other_shard))
    return (
        leaf_entries.withColumn("other", explode(sequence(lit(0), n_shards - 1)))
        .select(tile.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            partial(_verify_tiles, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the fewest blocks that meet the target bucket size, assuming random fingerprints."""
    for blocks in range(max_distance + 1, _BITS):
        if n_fingerprints <= _TARGET_BUCKET_ROWS << (
            _BITS * (blocks - max_distance) // blocks
        ):
            return blocks
    return _BITS


def block_masks(blocks: int, max_distance: int) -> list[int]:
    """Return a signed bitmask for each combination of ``blocks - max_distance`` blocks."""
    bounds = [_BITS * i // blocks for i in range(blocks + 1)]
    per_block_masks = [
        (1 << end) - (1 << start) for start, end in itertools.pairwise(bounds)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(per_block_masks, blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _iter_leaf_buckets(
    entries: DataFrame, max_distance: int, tile_rows: int
) -> Iterator[DataFrame]:
    """Yield the leaf bucket entries at each split level, with ``size`` set for oversized buckets.

    A split replicates each entry ``max_distance + 1`` times, so it is tried only where tiling would
    replicate more. It is accepted if it halves the candidate pairs, which also bounds the depth.
    """
    size = col("size")
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        buckets = entries.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("bits")
        )
        oversized = materialize(buckets.filter(size > tile_rows))
        hot_keys = HotKeys(entries, ["bucket"])
        split_candidates = oversized.filter(size > tile_rows * (max_distance + 1))
        if split_candidates.isEmpty():
            yield hot_keys.join(entries, oversized.drop("bits"), "left")
            return

        masks = split_candidates.select(
            "bucket",
            _split_bits_round_robin(col("bits"), max_distance + 1).alias("masks"),
        )
        child_key = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        child_entries = hot_keys.join(entries, masks).withColumn(
            "mask", explode("masks")
        )
        child_entries = materialize(
            child_entries.select("bucket", "fingerprint", child_key.alias("child"))
        )
        child_sizes = child_entries.groupBy("bucket", "child").count()
        pair_counts = child_sizes.groupBy("bucket").agg(
            F.sum(F.pow("count", 2)).alias("pairs")
        )
        should_split = coalesce(2 * col("pairs") <= F.pow(size, 2), lit(False)).alias(
            "is_split"
        )
        oversized = materialize(
            oversized.join(pair_counts, "bucket", "left").select(
                "bucket", size, should_split
            )
        )
        yield hot_keys.join(entries, oversized, "left").filter(
            "is_split IS NOT TRUE"
        ).drop("is_split")
        split_entries = hot_keys.join(
            child_entries, oversized.filter("is_split"), "left_semi"
        )
        entries = split_entries.selectExpr("fingerprint", "child AS bucket")


def _split_bits_round_robin(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` bitmasks."""
    positions = sequence(lit(0), lit(_BITS - 1))
    single_bit_masks = transform(
        positions, lambda pos: call_function("shiftleft", expr("1L"), pos)
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(assigned_bits, expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    content, bounds = flatten_to_bytes(texts)
    is_word_byte = is_non_whitespace(content)
    words = find_runs(is_word_byte, bounds)
    word_offsets = sizes_to_bounds(words.ends - words.starts)
    normalized = (
        np.insert(content.compress(is_word_byte), word_offsets[1:], ord(" "))
        .tobytes()
        .lower()
    )
    word_offsets += np.arange(len(word_offsets))

    word_counts = np.diff(words.bounds)
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), counts
    )
    byte_ranges = zip(
        word_offsets[shingle_starts].tolist(), (word_offsets[shingle_ends] - 1).tolist()
    )
    hashes = [
        xxh64_intdigest(normalized[start:end], _SEED) for start, end in byte_ranges
    ]
    return np.array(hashes, np.uint64), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes from histograms of their byte values."""
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    bin_offsets = bounds_to_group_ids(sizes_to_bounds(counts)) * 256
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    fingerprints = np.empty((len(counts), 8), np.uint8)
    for byte_index in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=len(counts) * 256
        )
        bit_counts = histogram.reshape(-1, 256) @ byte_to_bits
        fingerprints[:, byte_index] = np.packbits(2 * bit_counts > counts[:, None])
    return fingerprints.view(np.int64).ravel()


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile and link matches to their component's smallest fingerprint."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        is_carryover = tiles == batch["tile"][0].as_py()
        tiles = np.concatenate([tiles[is_carryover], batch["tile"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[is_carryover], batch["fingerprint"].to_numpy()]
        )
        unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        index_in_tile = np.arange(len(tiles)) - np.searchsorted(tiles, tiles)

        rows = np.arange(np.count_nonzero(is_carryover), len(tiles))
        lag = 1
        while len(rows := rows[index_in_tile[rows] >= lag]):
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
            )
            matches = rows[distances <= max_distance]
            roots = _union_components(roots, nodes[matches], nodes[matches - lag])
            lag += 1
        is_non_root = unique_fingerprints != unique_fingerprints[roots]
        yield pa.record_batch(
            {
                "a": unique_fingerprints[roots][is_non_root],
                "b": unique_fingerprints[is_non_root],
            }
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the ``src``-``dst`` edges and return each node's root.

    The root is the smallest node in the component.
    """
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
