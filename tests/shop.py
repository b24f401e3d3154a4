"""Builders for input tables. All visitors, items and orders in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aislestats.sources.schema import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def rule(order: int, key: str, field: str, value: str) -> dict:
    return dict(
        focus_key=key,
        rule_order=order,
        label=key.title(),
        item_field=field,
        match_value=value,
    )


RULES = [
    rule(2, "sofas", "item_category2", "SOFAS"),
    rule(1, "garden", "item_category", "GARDEN"),
    rule(3, "lamps", "item_category2", "LAMPS"),
    rule(4, "unused", "item_category", "NOTHING HAS THIS"),
]


def to_epoch_micros(timestamp: str) -> int:
    """A UTC time such as ``2026-09-07 10:00`` in microseconds."""
    return (datetime.fromisoformat(timestamp).replace(tzinfo=UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def item(
    name="Oak Bed", category="SLEEP", subcategory="Beds", revenue=None, **fields
) -> dict:
    return dict(
        item_name=name,
        item_category=category,
        item_category2=subcategory,
        item_revenue=revenue,
        **fields,
    )


def int_param(key: str | None, value: int | None) -> dict:
    return {"key": key, "value": {"int_value": value}}


def event(
    name, at="2026-09-07 10:00", *items, visitor="v1", session=1, **fields
) -> dict:
    """Build an event at a UTC time. ``channel``, ``order`` and ``total`` map to nested fields."""
    campaign = {"default_channel_group": fields.pop("channel", None)}
    ecommerce = {
        "transaction_id": fields.pop("order", None),
        "purchase_revenue": fields.pop("total", None),
    }
    return {
        "event_date": at[:10].replace("-", ""),
        "event_timestamp": to_epoch_micros(at),
        "event_name": name,
        "user_pseudo_id": visitor,
        "event_params": (
            [] if session is None else [int_param("ga_session_id", session)]
        ),
        "items": list(items),
        "ecommerce": ecommerce,
        "session_traffic_source_last_click": {"cross_channel_campaign": campaign},
        **fields,
    }


def view(at="2026-09-07 10:00", *items, **fields) -> dict:
    return event("view_item", at, *(items or [item()]), **fields)


def purchase(at="2026-09-07 10:00", *items, order="T1", **fields) -> dict:
    return event("purchase", at, *items, order=order, **fields)


def live_event(base_event: dict, delay: timedelta = timedelta(seconds=5)) -> dict:
    """Build an intraday event that is received ``delay`` after its event time."""
    return {
        **base_event,
        "received_at": EPOCH
        + timedelta(microseconds=base_event["event_timestamp"])
        + delay,
    }


def restated_event(base_event: dict, revision: int) -> dict:
    """Build a restated event. Higher revisions arrive earlier, which must not affect results."""
    return {
        **base_event,
        "revision": revision,
        "delivered_at": EPOCH - timedelta(days=revision),
    }


def request(
    request_id: int, on="2026-09-16", weeks=None, first=None, last=None, force=False
) -> dict:
    date_strings = dict(requested_on=on, date_from=first, date_to=last)
    dates = {
        name: day and date.fromisoformat(day) for name, day in date_strings.items()
    }
    return dict(request_id=request_id, preset_weeks=weeks, force_refresh=force, **dates)


def export_file(
    suffix: str, file_number: int, lines: Sequence[dict | str]
) -> list[dict]:
    """Build the rows of one export file. Events are JSON-encoded; strings are left unchanged."""
    raw_lines = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    return [
        dict(
            file_name=f"events_{suffix}/{file_number}.json",
            line_no=line_no,
            table_suffix=suffix,
            line=raw_line,
        )
        for line_no, raw_line in enumerate(raw_lines, start=1)
    ]


def add_file(data_dir: str | Path, table: str, records: Sequence[dict]) -> None:
    """Atomically add a file of ``records`` to a table, so a stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(
    base_dir: str | Path, web_events: Sequence[dict] = (), **other_tables
) -> str:
    """Write all input tables under ``base_dir``. Omitted tables are empty, except the focus rules."""
    data_dir = str(Path(base_dir, "tables"))
    records_by_table = {"web_events": web_events, "focus_rules": RULES, **other_tables}
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, records_by_table.get(table, []))
    return data_dir


def write_partitioned(base_dir: str | Path, web_events: Sequence[dict]) -> str:
    """Write the events partitioned by ``event_date``, along with the focus rules."""
    data_dir = Path(base_dir, "tables")
    arrow_table = pa.Table.from_pylist(
        list(web_events), to_arrow_schema(TABLE_SCHEMAS["web_events"])
    )
    pq.write_to_dataset(arrow_table, data_dir / "web_events.parquet", ["event_date"])
    add_file(data_dir, "focus_rules", RULES)
    return str(data_dir)
