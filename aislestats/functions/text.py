"""Normalization of item names, brands and category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    substring,
    substring_index,
    when,
)

NOT_SET = "(not set)"

# Code points with the Unicode White_Space property. Spark's built-in trim strips only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``.

    Trimming by a set of characters is slow, so it is skipped when both ends are visible ASCII.
    """
    text = col(text) if isinstance(text, str) else text
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def trim_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return nullif(trim_whitespace(text), lit(""))


def label(text: Column | str) -> Column:
    """Trim a category for display, preserving case. Blank or null values become ``(not set)``."""
    return coalesce(trim_to_null(text), lit(NOT_SET))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label so its variants match. Blank and ``(not set)`` become null."""
    return nullif(lower(trim_to_null(text)), lit(NOT_SET))


def product_range_name(brand: Column | str, item_name: Column | str) -> Column:
    """Return the product range: the brand, falling back to the item name up to its first space."""
    return coalesce(
        trim_to_null(brand), substring_index(trim_whitespace(item_name), " ", 1)
    )


def is_valid_id(column: str) -> Column:
    """Check that an item or transaction ID is not null, empty or the ``(not set)`` placeholder."""
    return col(column).isNotNull() & ~col(column).isin("", NOT_SET)
