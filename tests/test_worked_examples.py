"""Compare full job outputs with hand-calculated results for a small dataset.

Order O1 fails once and is then delivered three days later, ten minutes late. O2 is delivered early,
O3 is cancelled and O4 is never dispatched.
"""

import pytest

from dropmart.catalog import JOBS
from tests.rows import at, make_delivery, order, write_inputs

EXPECTED = {
    "kpi_rollup": [
        "all - - 4 1 25.00 1.67 37.50",
        "hub - H 3 0 0.00 7.50 43.33",
        "hub - K 1 1 100.00 -10.00 20.00",
        "month 2025-01-01 - 4 1 25.00 1.67 37.50",
        "month_hub 2025-01-01 H 3 0 0.00 7.50 43.33",
        "month_hub 2025-01-01 K 1 1 100.00 -10.00 20.00",
    ],
    "kpi_rolling_week": [
        "H 2025-01-10 2 2 0 0.00",
        "H 2025-01-11 0 2 0 0.00",
        "H 2025-01-12 0 2 0 0.00",
        "H 2025-01-13 1 3 0 0.00",
        "K 2025-01-10 1 1 1 100.00",
    ],
    "kpi_by_hub_per_attempt": ["H 2 0 0.00 7.50 65.00", "K 1 1 100.00 -10.00 20.00"],
    "cost_per_km": [
        "H INR medium 2 10.000 130.00 13.00 23.08",
        "K INR short 1 2.500 20.00 8.00 0.00",
    ],
    "hub_outcome_mix": ["H 2 1 1 0 0 50.00", "K 1 1 0 0 0 0.00"],
    "order_fulfilment": [
        "O1 2 2025-01-13 12:10:00 delivered 130.00",
        "O2 1 2025-01-10 12:20:00 delivered 20.00",
        "O3 0 - cancelled 0.00",
        "O4 0 - undispatched 0.00",
    ],
    "store_eta_performance": ["- 1 0 0 -", "S 3 2 1 2175.00"],
    "payload_audit": ["2 base_cost differs 40.00 41.01", "4 courier_id lost - C"],
    "ingest_lag": [
        "deliveries test 2025-01-10 4 0 1 0 0 7200000",
        "deliveries test 2025-01-13 1 0 0 0 0 0",
        "orders test 2025-01-10 5 0 0 0 0 0",
    ],
    "report_coverage": ["2025-01-10 2025-01-13 4 0 0 0 4"],
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    def make_drop_event(
        raw_id, event_ts, promised_ts, status, km, base, fuel, **overrides
    ):
        timestamps = {"promised_drop_utc": promised_ts, "actual_drop_utc": event_ts}
        cost_fields = {
            "distance_km": km,
            "base_cost": base,
            "fuel_surcharge": fuel,
            "currency": "INR",
        }
        return make_delivery(
            raw_id,
            "drop",
            event_ts,
            status=status,
            **timestamps,
            **cost_fields,
            **overrides
        )

    first_attempt = {"delivery_id": "D", "order_id": "O1"}
    deliveries = [
        make_delivery(
            1, "assign", at(1), hub_id="h", promised_drop_utc=at(30), **first_attempt
        ),
        make_drop_event(
            2, at(35), at(30), "failed", 3, 40, 10, hub_id="H", **first_attempt
        ),
        make_drop_event(
            3,
            at(10, days=3),
            at(days=3),
            "delivered",
            7,
            60,
            20,
            hub_id="H",
            order_id="O1",
        ),
        make_drop_event(
            4, at(20), at(30), "delivered", 2.5, 20, None, hub_id="K", order_id="O2"
        ),
        make_delivery(5, order_id="O4", is_valid=0, ingest_ts_ist=at(330 + 120)),
    ]
    deliveries[1]["payload_json"] = '{"base_cost": 41.005, "status": "failed"}'
    deliveries[3]["payload_json"] = '{"courier_id": "C", "base_cost": "19"}'
    orders = [order(raw_id, store_id="S", promised_eta_min=20) for raw_id in (1, 2, 3)]
    orders += [order(4), order(5, "cancel", at(2), order_id="O3")]
    input_dir = tmp_path_factory.mktemp("story")
    return write_inputs(input_dir, raw_deliveries=deliveries, raw_orders=orders)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, story_dir, name):
    rows = JOBS[name](spark, story_dir).collect()
    lines = (
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    )
    assert sorted(lines) == EXPECTED[name]
