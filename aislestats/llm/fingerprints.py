"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each n-gram of ``gram`` tokens gets a rolling hash, and the minimum of each sliding window of
``window`` hashes is selected, taking the rightmost on ties. Two texts that share
``gram + window - 1`` consecutive tokens are guaranteed to share a fingerprint, whose positions
locate the match in each text.

The implementation uses only column expressions, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aislestats.llm.frames import evaluate_once, null_to_empty

GRAM_TOKENS = 5
WINDOW_GRAMS = 4

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"

# Appending to an array copies it, so the rolling hash restarts after this many n-grams.
_CHUNK_SIZE = 16


def with_fingerprints(
    docs_df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprints",
    gram: int = GRAM_TOKENS,
    window: int = WINDOW_GRAMS,
) -> DataFrame:
    """Add ``output_col`` with the ordered (``position``, ``hash``) fingerprints of ``text_col``.

    Tokens are lowercased words, split every 32 characters, and positions are 0-based token indices.
    Null or blank text has no fingerprints; text shorter than an n-gram or a window has exactly one.
    Rows are processed independently, so duplicate rows and null IDs need no special handling. An
    existing ``output_col`` is overwritten, and all other columns pass through.
    """
    if not 0 < gram < 64 or window < 1:
        raise ValueError("gram must be from 1 to 63 and window at least 1")
    tokens = regexp_extract_all(lower(null_to_empty(text_col)), lit(TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: xxhash64(token))
    ngram_hashes = evaluate_once(
        token_hashes, lambda hashes: _rolling_hashes(hashes, gram)
    )
    return docs_df.withColumn(
        output_col, evaluate_once(ngram_hashes, lambda hashes: _winnow(hashes, window))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets of fingerprint hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute cyclic polynomial hashes: rotate, XOR out the old token and XOR in the new one."""
    num_ngrams = greatest(size(token_hashes) - gram + 1, lit(1))

    def update_hash(prev_hash: Column, delta: Column) -> Column:
        return _rotate_left(prev_hash, 1).bitwiseXOR(delta)

    def hash_chunk(start: Column) -> Column:
        seed = aggregate(
            F.slice(token_hashes, start + 1, gram), lit(0).cast("bigint"), update_hash
        )
        outgoing = F.slice(
            token_hashes, start + 1, least(lit(_CHUNK_SIZE), num_ngrams - start) - 1
        )
        deltas = transform(
            outgoing,
            lambda old, i: _rotate_left(old, gram).bitwiseXOR(
                token_hashes[start + i + gram]
            ),
        )
        return aggregate(
            deltas,
            array(seed),
            lambda acc, delta: array_append(
                acc, update_hash(element_at(acc, -1), delta)
            ),
        )

    hashes = flatten(
        transform(sequence(lit(0), num_ngrams - 1, lit(_CHUNK_SIZE)), hash_chunk)
    )
    return when(size(token_hashes) > 0, hashes).otherwise(token_hashes)


def _winnow(hashes: Column, window: int) -> Column:
    def rightmost_argmin(start: Column) -> Column:
        return aggregate(
            lit(list(range(1, window))).cast("array<int>"),
            start,
            lambda min_pos, offset: when(
                get(hashes, start + offset) <= hashes[min_pos], start + offset
            ).otherwise(min_pos),
        )

    windows = F.slice(hashes, 1, greatest(size(hashes) - window + 1, lit(1)))
    positions = array_distinct(
        transform(windows, lambda _, start: rightmost_argmin(start))
    )
    return transform(
        positions, lambda pos: struct(pos.alias("position"), hashes[pos].alias("hash"))
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
