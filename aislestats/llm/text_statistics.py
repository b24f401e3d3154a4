"""Document-level text statistics for quality filtering in any whitespace-delimited language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from aislestats.llm.frames import evaluate_once, null_to_empty, split_on_whitespace

# Any long text repeats most of its words, so repeats are counted within chunks of this many words.
CHUNK_WORDS = 100


def text_statistics(text: Column | str) -> Column:
    """Return text statistics as a struct of doubles.

    Ratios and means over empty input are 0, so every field is 0 for a null or empty text.
    """
    text_col = null_to_empty(text)
    lines = array_remove(split(text_col, "\n"), "")
    return evaluate_once(
        split_on_whitespace(text_col),
        lambda words_col: evaluate_once(
            lines,
            lambda lines_col: _build_statistics_struct(text_col, words_col, lines_col),
        ),
    )


def _build_statistics_struct(text: Column, words: Column, lines: Column) -> Column:
    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_ratio(char_class: str) -> Column:
        return safe_divide(
            length(regexp_replace(text, f"[^{char_class}]+", "")), length(text)
        )

    def duplicate_ratio(values: Column) -> Column:
        return safe_divide(size(values) - size(array_distinct(values)), size(values))

    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    chunk_distinct_total = aggregate(
        sequence(lit(1), size(words) + 1, lit(CHUNK_WORDS)),
        lit(0),
        lambda acc, start: acc
        + size(array_distinct(F.slice(words, start, CHUNK_WORDS))),
    )
    short_words = F.filter(words, lambda word: length(word) <= 3)
    punctuated_lines = F.filter(
        lines, lambda line: right(rtrim(line), lit(1)).isin(*'.!?"')
    )
    statistics = {
        "words": size(words),
        "chars_per_word": safe_divide(length(text), size(words)),
        "words_per_line": safe_divide(size(words), size(lines)),
        "short_word_share": safe_divide(size(short_words), size(words)),
        "repeated_word_share": safe_divide(
            size(words) - chunk_distinct_total, size(words)
        ),
        "repeated_triple_share": evaluate_once(trigram_hashes, duplicate_ratio),
        "repeated_line_share": duplicate_ratio(lines),
        "finished_line_share": safe_divide(size(punctuated_lines), size(lines)),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio("0-9"),
        "stop_share": char_ratio(".,;:"),
        "symbol_share": char_ratio(r"!#$%&*+/<=>?@\\^_{|}~"),
    }
    return struct(
        *[value.cast("double").alias(name) for name, value in statistics.items()]
    )
