"""Random synthetic input tables that exercise the edge cases the schemas allow.

Values are drawn from small pools, so timestamp ties, duplicate ids and boundary values are common.
"""

import unicodedata
from datetime import datetime, timedelta
from random import Random

from dropmart.functions.times import LOCAL_OFFSET
from tests.rows import (
    make_delivery,
    make_courier_edit,
    make_member,
    make_message,
    order,
)

HUBS = [
    None,
    "",
    "HUB-A",
    "hub-a",
    "HÜB-A",
    "HUB-A ",
    "HUB-B",
    "Hub-B",
    'Yard, "2"\nB',
    " हब",
]
COURIERS = [
    None,
    "",
    "CR-1",
    "cr-1",
    "ÇR-1",
    "CR-1 ",
    "CR-2",
    "CR-3",
    "cr-3",
    "CR-4",
    "CR-📦",
]
STATUSES = [
    None,
    "delivered",
    "delivered",
    "Delivered",
    "failed",
    "returned",
    "out_for_delivery",
]
DELIVERY_EVENT_TYPES = [
    "assign",
    "assign",
    "pickup",
    "drop",
    "drop",
    "DROP",
    "cost_posted",
]
COSTS = [None, None, "0", "-5", "0.01", "10", "10.01", "35.25", "40", "99999999.99"]
DISTANCES = [None, "0", "-1", "0.5", "2.999", "3", "7.999", "8", "400"]

# Dates around a year boundary, the jobs' default cutoffs and a daylight saving time transition.
DAYS = [
    datetime(2024, 12, 29, 23),
    datetime(2025, 1, 14, 18),
    datetime(2025, 1, 28, 23),
    datetime(2025, 1, 31, 18),
    datetime(2025, 2, 16, 8),
    datetime(2025, 3, 9, 1),
]

DELIVERY_PAYLOADS = [
    "{}",
    "null",
    "7",
    '"text"',
    '[{"hub_id": "HUB-A"}]',
    ' {"hub_id": "H\\u00dcB-A", "status": null, "base_cost": 10.005, "other_cost": "10"} ',
    '{"courier_id": 7, "currency": "INR", "fuel_surcharge": 1e1, "HUB_ID": "x", "": true}',
    '{"order_id": "O1", "base_cost": -0.004, "device": {"hub_id": "y"}, "a.b\\"": [1], "x": 1.5}',
]
ORDER_PAYLOADS = [
    "{}",
    "null",
    '[{"items": [{"sku": "A"}]}]',
    '{"items": []}',
    '{"items": {"sku": "A"}}',
    '{"items": "[1]", "coupon": 5}',
    '{"items": [{"sku": "A", "qty": 2, "price": 1.005}, {"sku": "A", "qty": 2.0, "price": 3}]}',
    '{"items": [null, 4, [], {"sku": 5, "qty": "2", "price": "3"},'
    ' {"sku": "é\\n\\"", "qty": 1.5}]}',
    '{"items": [{"sku": "", "qty": 2147483648, "price": 9999999999.995}, {"qty": -1e2}]}',
]

# Deliberately malformed values that override valid fields in some feed messages.
FEED_FAULTS = [
    {"src_system": None},
    {"event_ts_utc": None, "event_type": "t" * 33},
    {"order_id": None, "delivery_id": None},
    {"order_id": "📦" * 64, "currency": "€€€"},
    {"order_id": "o" * 64 + " ", "currency": "INR "},
    {"payload_json": None},
    {"payload_json": ""},
    {"payload_json": "{'a': 1}"},
    {"payload_json": '{"a": 1} x'},
    {"payload_json": "1, 2"},
    {"order_value": "9999999999.9949", "base_cost": "-1.005", "distance_km": "0.0005"},
    {"order_value": "9999999999.995", "distance_km": "-99999.9995"},
    {"promised_eta_min": 2**31, "other_cost": "10000000000"},
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    candidates = [
        _random_delivery(rng, raw_id) for raw_id in rng.sample(range(1, 5000), 700)
    ]
    deliveries = list({_event_key(event): event for event in candidates}.values())
    orders = [_random_order(rng, raw_id) for raw_id in rng.sample(range(1, 5000), 250)]
    courier_updates = [
        make_courier_edit(
            n,
            rng.choice(COURIERS[1:]),
            _random_time(rng),
            rng.choice([None, "A", "a"]),
            n % 2,
        )
        for n in rng.sample(range(500), 90)
    ]
    new_deliveries = [_random_delivery(rng, 0) for _ in range(120)]
    return {
        "raw_deliveries": deliveries,
        "raw_orders": orders,
        "delivery_feed": _random_feed(
            rng, deliveries[:30] + new_deliveries + new_deliveries[:40]
        ),
        "order_feed": _random_feed(rng, orders[:100]),
        "dim_hub": [
            make_member("hub", 3, "hub-a", "North", 0),
            make_member("hub", 9, "HUB-UNUSED"),
        ],
        "dim_courier": [
            make_member("courier", 2, "Cr-1", "A"),
            make_member("courier", 5, "CR-2", None, 0),
            make_member("courier", 6, "CR-UNUSED"),
        ],
        "courier_updates": courier_updates + courier_updates[:10],
    }


def _random_time(rng: Random, day: datetime | None = None) -> datetime:
    minutes = rng.choice([0, 0, 15, 30, 30, 45, 60, 90, 120, 240])
    jitter_ms = rng.choice([0, 0, 0, 1, -1, 30_000])
    return (day or rng.choice(DAYS)) + timedelta(
        minutes=minutes, milliseconds=jitter_ms
    )


def _random_ingest_metadata(rng: Random, event_ts: datetime) -> dict:
    lag = timedelta(
        hours=rng.choice([0, 0, 0, 1, 24, 500]), milliseconds=rng.randint(-1, 1)
    )
    return {
        "src_system": rng.choice(["app", "App", "desk"]),
        "ingest_ts_ist": event_ts + LOCAL_OFFSET + lag,
        "is_valid": rng.choice([1] * 12 + [0, 2, -1]),
        "validation_notes": rng.choice([None, None, "seen"]),
    }


def _random_order_id_and_day(rng: Random, order_number: int) -> tuple[str, datetime]:
    id_template = rng.choice(["O{}"] * 12 + ["ó{}", "O{} "])
    return (
        id_template.format(order_number),
        DAYS[(order_number + (rng.random() < 0.1)) % len(DAYS)],
    )


def _random_delivery(rng: Random, raw_id: int) -> dict:
    delivery_number = rng.randrange(130)
    order_id, day = _random_order_id_and_day(rng, delivery_number % 90)
    event_ts = _random_time(rng, day)
    return make_delivery(
        raw_id,
        rng.choice(DELIVERY_EVENT_TYPES),
        event_ts,
        order_id=order_id,
        delivery_id=rng.choice(["DE{}"] * 9 + ["dé{}"]).format(delivery_number),
        courier_id=rng.choice(COURIERS),
        hub_id=rng.choice(HUBS),
        status=rng.choice(STATUSES),
        promised_drop_utc=rng.choice([None] + [_random_time(rng, day)] * 6),
        actual_drop_utc=rng.choice([None] + [_random_time(rng, day)] * 2),
        distance_km=rng.choice(DISTANCES),
        base_cost=rng.choice(COSTS),
        fuel_surcharge=rng.choice(COSTS[:5]),
        other_cost=rng.choice(COSTS[:3]),
        currency=rng.choice([None, "INR", "INR", "inr"]),
        payload_json=rng.choice(DELIVERY_PAYLOADS),
        **_random_ingest_metadata(rng, event_ts),
    )


def _random_order(rng: Random, raw_id: int) -> dict:
    order_id, day = _random_order_id_and_day(rng, rng.randrange(5, 100))
    event_ts = _random_time(rng, day)
    return order(
        raw_id,
        rng.choice(["create", "create", "create", "Create", "update", "cancel"]),
        event_ts,
        order_id=order_id,
        customer_id=rng.choice([None, "", "GUEST", "GUEST", f"CU{rng.randrange(15)}"]),
        store_id=rng.choice([None, "S1", "s1", "S2"]),
        order_value=rng.choice(COSTS),
        payment_method=rng.choice([None, "upi", "card"]),
        promised_eta_min=rng.choice([None, -5, 0, 15, 30, 2**31 - 1]),
        payload_json=rng.choice(ORDER_PAYLOADS),
        **_random_ingest_metadata(rng, event_ts),
    )


def _random_feed(rng: Random, events: list[dict]) -> list[dict]:
    messages = []
    for message_number, event in zip(rng.sample(range(-50, 900), len(events)), events):
        jitter = timedelta(microseconds=rng.choice([0, 0, 499, 500, -500]))
        timestamps = {
            "event_ts_utc": event["event_ts_utc"] + jitter,
            "received_utc": _random_time(rng) + jitter,
        }
        fault = rng.choice(FEED_FAULTS) if rng.random() < 0.35 else {}
        messages.append(make_message(message_number, event, **timestamps | fault))
    return messages + rng.choices(messages, k=25)


def _event_key(event: dict) -> tuple:
    ascii_id = unicodedata.normalize("NFD", event["delivery_id"]).encode(
        "ascii", "ignore"
    )
    return ascii_id.lower(), event["event_ts_utc"], event["event_type"].lower()
