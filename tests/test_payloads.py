"""Tests that packed JSON payloads round-trip to their exact input values."""

import json
from decimal import Decimal

import pytest

from dropmart.functions.payloads import is_valid_json
from dropmart.quality import jobs, payloads
from dropmart.schemas import COST_COLUMNS, ORDER_ATTRIBUTES
from dropmart.sources.inputs import read_table
from tests.rows import create_df, order, table, collect_sorted

DELIVERY_PAYLOAD_FIELDS = (
    "delivery_id",
    "order_id",
    "courier_id",
    "hub_id",
    "status",
    "currency",
    *COST_COLUMNS,
)
ITEM_TYPES = {"sku": str, "qty": Decimal, "price": Decimal}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_json(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def get_typed_field(obj, name, expected_type):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else None


def test_delivery_payloads_round_trip(spark, data_dir):
    packed = jobs.pack_delivery_payloads(spark, data_dir).collect()
    assert {
        raw_id: (delivery_id, parse_json(text)) for raw_id, delivery_id, text in packed
    } == {
        event.raw_delivery_id: (
            event.delivery_id,
            {name: event[name] for name in DELIVERY_PAYLOAD_FIELDS},
        )
        for event in read_table(spark, data_dir, "raw_deliveries").collect()
    }


def test_order_payloads_round_trip(spark, data_dir):
    expected = {}
    for event in read_table(spark, data_dir, "raw_orders").collect():
        items = [
            {
                name: get_typed_field(item, name, field_type)
                for name, field_type in ITEM_TYPES.items()
            }
            for item in get_typed_field(parse_json(event.payload_json), "items", list)
            or []
        ]
        fields = {name: event[name] for name in ("order_id", *ORDER_ATTRIBUTES)}
        expected[event.raw_order_id] = (len(items), fields | {"items": items})
    packed = jobs.pack_order_payloads(spark, data_dir).collect()
    assert {
        raw_id: (count, parse_json(text)) for raw_id, count, text in packed
    } == expected


def test_plain_decimals_are_exact_up_to_38_digits_and_others_fall_back_to_double(spark):
    input_prices = [
        "9" * 38,
        "0." + "7" * 37,
        "1" * 43,
        "1.00499999999999999999e0",
        "1e400",
    ]
    items = ", ".join(f'{{"price": {number}}}' for number in input_prices)
    events_df = table(
        spark, "raw_orders", [order(1, payload_json=f'{{"items": [{items}]}}')]
    )
    packed = parse_json(payloads.pack_order_payloads(events_df).first().packed_json)
    prices = [item["price"] for item in packed["items"]]
    assert prices[:2] == [Decimal(number) for number in input_prices[:2]]
    assert list(map(float, prices[2:])) == list(map(float, input_prices[2:]))


def test_is_valid_json_respects_spark_nesting_limit(spark):
    nested_df = create_df(
        spark, "depth int, text string", [(n, "[" * n + "]" * n) for n in (999, 1_200)]
    )
    assert collect_sorted(nested_df.select("depth", is_valid_json("text"))) == [
        (999, True),
        (1_200, False),
    ]
