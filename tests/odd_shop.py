"""Generate a small, random, fully synthetic shop dataset with the edge cases the schemas allow.

Values come from short lists and timestamps from a coarse grid, so ties and exact boundaries (30
minutes, an hour, 30 days, half a cent) are common. One skewed session has a third of all events.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests import shop

NAMES = [
    *[
        "Oak Bed",
        "Oak Bed",
        " Oak Bed\t",
        "oak bed",
        "Ash Sofa",
        "Ash\N{NO-BREAK SPACE}Lamp",
    ],
    *['Cot 48" L\\R', "Crème Vase", "\N{HERB} Pot", "\N{FULLWIDTH TILDE} Rug"],
    *["Elm Desk", "Yew Box", "(not set)", "\N{IDEOGRAPHIC SPACE}", "", None],
]
CATEGORIES = [
    *["GARDEN", "garden\n", "SLEEP", "SLEEP", "Sleep", "DÉCOR", "décor"],
    *["(not set)", " ", None],
]
SUBCATEGORIES = [
    "Sofas",
    "\tSOFAS",
    "Beds",
    "Beds",
    "Lamps",
    "Other",
    "(NOT SET)",
    "",
    None,
]
EVENT_NAMES = [
    *["view_item"] * 6,
    *["session_start", "purchase", "add_to_cart"] * 2,
    *[
        "begin_checkout",
        "view_item_list",
        "search",
        "page_view",
        "View_Item",
        "purchase ",
    ],
]
AMOUNTS = [
    None,
    0.0,
    0.005,
    1.005,
    -1.005,
    2.675,
    19.99,
    19.99,
    250.0,
    -250.0,
    33.333333,
]
CHANNELS = ["Email", "Email", "Paid", " Paid", "Direct", "Unassigned", "", None]
DAYS = [
    *[
        "2023-03-27",
        "2024-02-29",
        "2024-09-01",
        "2025-09-08",
        "2025-12-31",
        "2026-01-01",
    ],
    *[
        "2026-05-31",
        "2026-06-14",
        "2026-06-15",
        "2026-07-01",
        "2026-08-08",
        "2026-08-16",
    ],
    *[
        "2026-08-17",
        "2026-08-31",
        "2026-09-06",
        "2026-09-07",
        "2026-09-13",
        "2026-09-14",
    ],
]

# Synthetic export lines, deliberately malformed.
MALFORMED_LINES = [
    *[
        "",
        "  ",
        "null",
        "[]",
        "17",
        '"text"',
        "{}",
        "not json",
        '{"event_date":"202609',
    ],
    '{"event_date":"20260907","event_name":"purchase"} and more',
    '{"event_date":"20260907","event_name":"purchase"}{}',
    '[{"event_date":"20260907","event_name":"purchase"}]',
    '{"event_date":"20260231","event_name":"purchase"}',
    '{"event_date":"2026-09-07","event_name":"purchase"}',
    '{"event_date":null,"event_name":"purchase","ecommerce":null,"items":null}',
    '{"event_date":"20260907","event_name":""}',
    '{"event_date":"20260907","Event_Name":"purchase"}',
    ' {"event_date":"20260907","event_name":"x","event_timestamp":"12","items":[{"new":null}]} ',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the focus rules."""
    rng = random.Random(seed)
    daily_events = _random_events(rng, DAYS, 900)
    intraday_events = _random_events(
        rng, ["2026-09-13", "2026-09-14", "2026-09-15", "2026-09-16"], 400
    )
    intraday_events += [
        event for event in daily_events if event["event_date"] == "20260914"
    ][::2]
    delays = [
        timedelta(seconds=-3),
        timedelta(hours=2),
        timedelta(hours=2, microseconds=1),
    ]
    restatements = [
        ("2026-09-07", 1),
        ("2026-09-07", 3),
        ("2026-09-09", 1),
        ("2024-02-29", 2),
    ]
    first_file = shop.export_file(
        "20260907", 1, [*_random_events(rng, DAYS[-4:], 60), *MALFORMED_LINES]
    )
    return {
        "web_events": daily_events,
        "intraday_events": [
            shop.live_event(event, rng.choice(delays)) for event in intraday_events
        ],
        "restated_events": [
            shop.restated_event(event, revision)
            for day, revision in restatements
            for event in _random_events(rng, [day], 12)
        ],
        "export_lines": [
            *first_file,
            *shop.export_file("20260830", 1, _random_events(rng, ["2026-08-31"], 10)),
            *shop.export_file(
                "intraday_20260907", 1, _random_events(rng, ["2026-09-07"], 10)
            ),
            *first_file,
        ],
        "period_requests": [
            shop.request(1),
            shop.request(2, on="2026-09-13", weeks=4, force=True),
            shop.request(3, weeks=26, first="2026-01-01", last="2026-01-02"),
            shop.request(4, first="2026-09-07", last="2026-09-13"),
            shop.request(5, first="2026-09-08", last="2026-09-01"),
            shop.request(6, weeks=0),
            shop.request(7, first="2020-01-01", last="2020-01-01"),
            shop.request(8, last="2026-09-01"),
            shop.request(9, first="2026-06-15", last="2026-09-08"),
        ],
    }


def _random_events(rng: random.Random, days: list[str], count: int) -> list[dict]:
    events = [
        _random_event(rng, date.fromisoformat(rng.choice(days))) for _ in range(count)
    ]
    return events + rng.choices(events, k=count // 10)


def _random_event(rng: random.Random, day: date) -> dict:
    choice = rng.choice
    start = datetime(day.year, day.month, day.day, 22)
    event_time = start + timedelta(
        minutes=30 * rng.randrange(7), microseconds=choice([0, 0, 0, 1])
    )
    visitor = choice([*"abcdefghijkl", "\N{HERB}", "\N{FULLWIDTH TILDE}", "", None])
    session = choice([7, day.toordinal() * 86_400, day.toordinal() * 86_400, -5, None])
    if rng.random() < 1 / 3:
        visitor, session = "terminal", 7
    event = shop.event(
        choice(EVENT_NAMES),
        str(event_time),
        *[_random_item(rng) for _ in range(choice([0, 1, 1, 1, 2, 4]))],
        visitor=visitor,
        session=session,
        event_date=f"{day:%Y%m%d}",
        user_id=choice(["", f"account {rng.randrange(150)}", *[None] * 20]),
        channel=choice(CHANNELS),
        order=choice([None, "", "(not set)", "T0", *[f"T{rng.randrange(60)}"] * 8]),
        total=choice(AMOUNTS),
        device=choice(
            [None, {"category": None}, {"category": "mobile"}, {"category": "desktop"}]
        ),
    )
    extra_params = [
        shop.int_param("ga_session_id", 99),
        shop.int_param(None, 1),
        {"key": "ga_session_id", "value": {"string_value": "7"}},
        {
            "key": "value",
            "value": choice([None, {"double_value": 1.5, "string_value": ""}]),
        },
        {
            "key": "search_term",
            "value": {"string_value": choice(["bed", " BED", "sofa", " ", None])},
        },
    ]
    event["event_params"] += [param for param in extra_params if rng.random() < 0.1]
    if event["event_name"] == "search":
        event["event_params"].append(extra_params[-1])
    rng.shuffle(event["event_params"])
    for field in (
        "event_params",
        "items",
        "ecommerce",
        "session_traffic_source_last_click",
    ):
        if rng.random() < 0.04:
            event[field] = None
    return event


def _random_item(rng: random.Random) -> dict:
    choice = rng.choice
    return shop.item(
        choice([*NAMES, *[f"Rare Stool {rng.randrange(40)}"] * 6]),
        choice(CATEGORIES),
        choice([*SUBCATEGORIES, *[f"Kind {rng.randrange(50)}"] * 3]),
        revenue=choice(AMOUNTS),
        item_id=choice([None, "", "(not set)", " ", *[f"K{rng.randrange(400)}"] * 2]),
        item_brand=choice(
            ["House", " house ", "Wren", "Moss", "(not set)", "\t", None]
        ),
        quantity=choice([None, 0, 1, 2, -1]),
        price=choice([None, 0.0, 10.0, 10.0, 12.5]),
    )
