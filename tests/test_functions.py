"""Test session, label, focus group and money rules with hand-written cases."""

from __future__ import annotations

import contextlib
import re
import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from aislestats.functions import dates, money, text
from aislestats.functions.focus import FocusRule, focus_key
from aislestats.operators.bounded import collect_at_most, create_small_dataframe
from aislestats.operators.facts import build_event_facts, item_facts
from aislestats.sources.tables import read_events
from tests import shop


def values(spark, schema, inputs, column):
    return [
        row[0]
        for row in create_small_dataframe(spark, inputs, schema)
        .select(column)
        .collect()
    ]


def test_white_space_matches_unicode_property():
    # str.isspace() also treats the four information separators as whitespace.
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_label_trims_whitespace_fills_blanks_and_preserves_case(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    inputs = [
        f"{text.WHITE_SPACE}Day  Beds{text.WHITE_SPACE}",
        "voilà",
        zero_width,
        "\t\n",
        "",
        None,
    ]
    actual = values(spark, "t string", [(label,) for label in inputs], text.label("t"))
    assert actual == [
        "Day  Beds",
        "voilà",
        zero_width,
        "(not set)",
        "(not set)",
        "(not set)",
    ]


def test_product_range_uses_brand_or_first_word_of_name(spark):
    inputs = [
        (" Wren ", "Oak Bed"),
        ("\t", " Oak Bed"),
        (None, "Oak\tBed 2"),
        (None, " "),
        ("", None),
    ]
    actual = values(
        spark,
        "brand string, name string",
        inputs,
        text.product_range_name("brand", "name"),
    )
    assert actual == ["Wren", "Oak", "Oak\tBed", "", None]


def test_focus_key_uses_lowest_numbered_matching_rule(spark):
    rules = [FocusRule(**rule) for rule in shop.RULES]
    inputs = [
        (" garden\t", "Sofas"),
        ("LOUNGE", "sofas"),
        (None, "LAMPS"),
        ("Sofas", "Garden"),
        (None, None),
    ]
    schema = "item_category string, item_category2 string"
    assert values(spark, schema, inputs, focus_key(rules)) == [
        "garden",
        "sofas",
        "lamps",
        None,
        None,
    ]
    assert values(spark, schema, inputs, focus_key([])) == [None] * 5


def test_focus_rule_rejects_non_category_field():
    with pytest.raises(ValueError, match="unknown field"):
        FocusRule(1, "cheap", "Cheap", "price", "1")


def test_rounds_half_away_from_zero(spark):
    inputs = [(1.005,), (-1.005,), (2.675,), (0.004999,), (None,)]
    actual = values(
        spark, "v double", inputs, money.round_to_cents(money.to_decimal_amount("v"))
    )
    assert actual == [Decimal(amount) for amount in ("1.01", "-1.01", "2.68", "0", "0")]


def test_money_sum_is_exact(spark):
    amounts_df = create_small_dataframe(
        spark, [(1e12,), (0.001,), (-1e12,)] * 5, "v double"
    )
    assert amounts_df.agg(
        money.sum_and_round_to_cents(money.to_decimal_amount("v"))
    ).first()[0] == Decimal("0.01")


def test_shard_name_must_be_valid_eight_digit_date(spark):
    def try_parse_date(name):
        with contextlib.suppress(ValueError):
            return date.fromisoformat(name) if re.fullmatch("[0-9]{8}", name) else None

    replacements = [*"09 T+-.\n", "", "00", "\N{ARABIC-INDIC DIGIT ONE}"]
    names = [
        name[:i] + replacement + name[i + 1 :]
        for name in ("20240229", "20261130")
        for i in range(8)
        for replacement in replacements
    ]
    actual = values(
        spark, "t string", list(zip(names)), dates.try_parse_shard_date(col("t"))
    )
    assert actual == list(map(try_parse_date, names))


def test_time_buckets_handle_pre_epoch_timestamps(spark):
    timestamps = [(-1,), (0,), (dates.DAY_US - 1,)]
    hours = values(
        spark, "t bigint", timestamps, dates.floor_timestamp("t", dates.HOUR_US)
    )
    assert hours == [-dates.HOUR_US, 0, 23 * dates.HOUR_US]
    days = values(spark, "t bigint", timestamps, dates.utc_day(col("t")))
    assert days == ["1969-12-31", "1970-01-01", "1970-01-01"]


def test_session_key_requires_visitor_and_integer_in_first_session_id_param(
    spark, tmp_path
):
    string_param = {"key": "ga_session_id", "value": {"string_value": "5"}}
    duplicate_param = shop.int_param("ga_session_id", 6)
    events = [
        shop.view(
            event_params=[
                shop.int_param(None, 4),
                shop.int_param("ga_session_id", 5),
                duplicate_param,
            ]
        ),
        shop.view(event_params=[string_param, duplicate_param]),
        shop.view(event_params=None),
        shop.view(session=None),
        shop.view(visitor=None),
    ]
    facts_df = build_event_facts(
        read_events(spark, shop.write_tables(tmp_path, events))
    )
    assert [row.session_key for row in facts_df.collect()] == [
        "v1-5",
        None,
        None,
        None,
        None,
    ]


def test_item_facts_fill_purchase_defaults_and_drop_events_without_items(
    spark, tmp_path
):
    timestamp = "2026-09-07 10:00"
    events = [
        shop.purchase(timestamp, shop.item(), shop.item(revenue=-2.5, quantity=0)),
        shop.view(timestamp, shop.item(revenue=9.0, quantity=3), order="T9"),
        shop.purchase(timestamp),
        shop.purchase(timestamp, items=None),
        shop.event("View_Item", timestamp, shop.item()),
    ]
    facts_df = item_facts(read_events(spark, shop.write_tables(tmp_path, events)))
    actual = facts_df.select("entry_no", "transaction_id", "units", "revenue").collect()
    assert actual == [
        (1, "T1", 1, 0),
        (2, "T1", 0, Decimal("-2.5")),
        (1, None, None, None),
    ]


def test_collect_at_most_raises_when_limit_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
