"""Rules that assign items to focus groups, each of which has its own deep-dive page."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, least, lit, nullif, upper

from aislestats.functions.text import trim_whitespace

RULE_FIELDS = ("item_category", "item_category2")


@dataclass(frozen=True, order=True)
class FocusRule:
    """A rule assigning item entries whose ``item_field`` equals ``match_value`` to a focus group.

    The field is trimmed and uppercased before comparison. If several rules match, the one with
    the lowest ``rule_order`` takes precedence.
    """

    rule_order: int
    focus_key: str
    label: str
    item_field: str
    match_value: str

    def __post_init__(self) -> None:
        if self.item_field not in RULE_FIELDS:
            raise ValueError(
                f"rule {self.focus_key!r} tests unknown field {self.item_field!r}"
            )

    def matches(self) -> Column:
        """Check whether an item entry matches this rule, ignoring rule precedence."""
        return _normalize_field(self.item_field).eqNullSafe(self.match_value)


def focus_key(rules: Sequence[FocusRule]) -> Column:
    """Return the key of the highest-priority rule matching an item entry, or null if none match.

    Each field is normalized once and looked up in the match values, however many rules use it.
    """
    sorted_rules = sorted(rules)
    positions = []
    for field in RULE_FIELDS:
        values = [
            rule.match_value if rule.item_field == field else None
            for rule in sorted_rules
        ]
        positions.append(
            nullif(
                array_position(_string_array(values), _normalize_field(field)), lit(0)
            )
        )
    return get(focus_keys_array(sorted_rules), least(*positions).cast("int") - 1)


def focus_keys_array(rules: Sequence[FocusRule]) -> Column:
    """Return the rules' focus keys as an array, to explode when every group needs a row."""
    return _string_array([rule.focus_key for rule in rules])


def rules_fingerprint(rules: Sequence[FocusRule]) -> str:
    """Hash the rules into a directory name, so that changing them invalidates stored results."""
    return "rules-" + hashlib.sha256(repr(sorted(rules)).encode()).hexdigest()[:16]


def _normalize_field(field: str) -> Column:
    return upper(trim_whitespace(field))


def _string_array(values: Sequence[str | None]) -> Column:
    return array(*map(lit, values)).cast("array<string>")
