"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAM_SCHEMA = record(
    key=StringType(),
    value=record(
        string_value=StringType(), int_value=LongType(), double_value=DoubleType()
    ),
)

ITEM_SCHEMA = record(
    item_id=StringType(),
    item_name=StringType(),
    item_brand=StringType(),
    item_category=StringType(),
    item_category2=StringType(),
    price=DoubleType(),
    quantity=LongType(),
    item_revenue=DoubleType(),
)

ECOMMERCE_SCHEMA = record(transaction_id=StringType(), purchase_revenue=DoubleType())

EVENT_SCHEMA = record(
    event_date=StringType(),
    event_timestamp=LongType(),
    event_name=StringType(),
    user_pseudo_id=StringType(),
    user_id=StringType(),
    event_params=ArrayType(PARAM_SCHEMA),
    items=ArrayType(ITEM_SCHEMA),
    ecommerce=ECOMMERCE_SCHEMA,
    device=record(category=StringType()),
    session_traffic_source_last_click=record(
        cross_channel_campaign=record(default_channel_group=StringType())
    ),
)

TABLE_SCHEMAS = {
    "web_events": EVENT_SCHEMA,
    "restated_events": StructType(
        [*EVENT_SCHEMA, *record(revision=IntegerType(), delivered_at=TimestampType())]
    ),
    "intraday_events": StructType(
        [*EVENT_SCHEMA, *record(received_at=TimestampType())]
    ),
    "export_lines": record(
        file_name=StringType(),
        line_no=LongType(),
        table_suffix=StringType(),
        line=StringType(),
    ),
    "focus_rules": record(
        focus_key=StringType(),
        rule_order=LongType(),
        label=StringType(),
        item_field=StringType(),
        match_value=StringType(),
    ),
    "period_requests": record(
        request_id=LongType(),
        requested_on=DateType(),
        preset_weeks=IntegerType(),
        date_from=DateType(),
        date_to=DateType(),
        force_refresh=BooleanType(),
    ),
}


def find_schema_mismatches(
    actual: DataType, expected: DataType, path: str = ""
) -> Iterator[str]:
    """Yield a message for each expected field that is missing or has the wrong type."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
