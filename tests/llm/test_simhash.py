"""Test SimHash clustering against a brute-force pairwise comparison of reference fingerprints."""

from __future__ import annotations

import itertools
import random

import pytest
from xxhash import xxh64_intdigest

from aislestats.llm.jobs import near_duplicates
from aislestats.llm.simhash import (
    choose_block_count,
    drop_near_duplicates,
    simhash,
    find_spanning_edges,
)
from aislestats.operators.bounded import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_text,
    read_rows,
    split_on_whitespace,
)
from tests.support import collect_rows


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *[f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_near_duplicate_pairs(fingerprints):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_simhash_matches_reference_for_edge_cases_ties_and_long_texts(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "A\tb  C",
        random_text(5, 1),
        "a b c d " * 9,
        random_text(70_000, 2),
    ]
    actual = collect_rows(documents(enumerate(texts)).select("doc_id", simhash("text")))
    assert [value % 2**64 for _, value in actual] == list(map(fingerprint, texts))


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
@pytest.mark.parametrize(("blocks", "tile_rows"), [(5, 8), (7, 1_000)])
def test_blocking_and_tiling_preserve_connected_components(spark, blocks, tile_rows):
    rng, values = random.Random(3), {0, -1, -(2**63)}
    while len(values) < 120:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
        )
        values.add(((rng.choice(sorted(values)) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    df = create_small_dataframe(spark, list(zip(values)), "fingerprint bigint")
    edges = collect_rows(find_spanning_edges(df, blocks=blocks, tile_rows=tile_rows))
    expected = reference_component_ids(
        values, find_near_duplicate_pairs({value: value for value in values})
    )
    assert (
        reference_component_ids(values, edges) == expected
        and 1 < len(set(expected.values())) < 60
    )


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    values = [1 << i | 1 << j for i, j in itertools.combinations(range(63), 2)]
    edges = collect_rows(
        find_spanning_edges(
            create_small_dataframe(spark, list(zip(values)), "fingerprint bigint")
        )
    )
    assert len(edges) < 10 * len(values) and set(
        reference_component_ids(values, edges).values()
    ) == {3}


def test_bucket_splitting_preserves_connected_components(spark):
    rng = random.Random(4)
    values = {(rng.getrandbits(24) << 40) - 2**63 for _ in range(700)} | set(range(40))
    df = create_small_dataframe(spark, list(zip(values)), "fingerprint bigint")
    edges = collect_rows(find_spanning_edges(df, tile_rows=5))
    expected = reference_component_ids(
        values, find_near_duplicate_pairs({value: value for value in values})
    )
    assert (
        reference_component_ids(values, edges) == expected
        and 100 < len(set(expected.values())) < 600
    )


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    # Pairs of fingerprints that differ by one bit. All rows share the same first block.
    fingerprint_expr = (
        "shiftleft(xxhash64(id DIV 2), 14) + shiftleft(id % 2, 13) AS fingerprint"
    )
    edges_df = find_spanning_edges(spark.range(400_000).selectExpr(fingerprint_expr))
    assert edges_df.filter("(a ^ b) = shiftleft(1, 13)").distinct().count() == 200_000


def test_block_count_grows_with_fingerprint_count():
    assert [choose_block_count(10**power, 4) for power in (3, 8, 10, 12)] == [
        5,
        6,
        7,
        8,
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(documents):
    long_text = random_text(3_000, 1)
    records = [
        (7, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
        (9, None),
    ]
    records += [
        (8, " "),
        (None, random_text(50, 2)),
        (None, random_text(50, 3)),
        (8, random_text(50, 4)),
    ]
    docs_df = documents(records, "fingerprint", "document", "row", "first")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        map(records.index, collect_rows(deduplicated_df, "doc_id", "text"))
    ) == [1, 5, 6, 7, 8]


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    records = read_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in records}
    component_ids = reference_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_rows(near_duplicates(spark, sample_dir)) == sorted(expected)
