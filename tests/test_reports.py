"""Test reports against hand-calculated results and with skewed keys."""

from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest

from dropmart.catalog import JOBS
from dropmart.operators import sequences
from dropmart.operators.staging import delivery_metrics, valid_only
from dropmart.plain_sql import load_plain_sql
from dropmart.reports import costs, hubs, kpis, orders, trends
from dropmart.session import session_settings
from tests.comparing import assert_same_rows, run_sql
from tests.rows import at, make_delivery, make_member, order, table, collect_sorted

# Hub, courier, status, promised and actual drop times (December 2024), base, fuel and other costs.
EVENTS = [
    ("NORTH", "C1", "delivered", "28 10:00:00", "28 10:00:00", "70", "10", "5"),
    ("North", "C1", "delivered", "28 10:00:30", "28 10:01:29.999", "40", "4", None),
    ("SOUTH", "C2", "failed", "28 11:00:30", "28 10:59:00", "50.05", "5.01", "3"),
    ("SOUTH", "C2", "out_for_delivery", "30 23:50:00", None, None, None, None),
    ("SOUTH", "C2", "delivered", "30 23:50:00", "31 00:05:00", "60", "6", "4.01"),
    (None, "C1", "returned", "30 09:00:00", "30 08:50:00", "45", "4.50", "3"),
    ("WEST", None, "delivered", None, "30 12:00:00", "80", "8", "10"),
]


@pytest.fixture
def deliveries(spark):
    def parse_december_timestamp(day_time):
        return day_time and datetime.fromisoformat(f"2024-12-{day_time}")

    events = [
        make_delivery(
            raw_id,
            hub_id=hub,
            courier_id=courier,
            status=status,
            promised_drop_utc=parse_december_timestamp(promised),
            actual_drop_utc=parse_december_timestamp(actual),
            base_cost=base,
            fuel_surcharge=fuel,
            other_cost=other,
        )
        for raw_id, (
            hub,
            courier,
            status,
            promised,
            actual,
            base,
            fuel,
            other,
        ) in enumerate(EVENTS)
    ]
    invalid = [
        events[0] | {"raw_delivery_id": 10 + flag, "is_valid": flag} for flag in (0, 2)
    ]
    return valid_only(table(spark, "raw_deliveries", events + invalid))


def format_rows(df):
    """Collect each row as a space-separated string, preserving row order."""
    return [" ".join(map(str, row)) for row in df.collect()]


def test_per_event_delivery_metrics(deliveries):
    metrics_df = delivery_metrics(deliveries).select(
        "delay_minutes", "is_on_time", "total_cost"
    )
    assert format_rows(metrics_df) == [
        "0 1 85.00",
        "0 0 44.00",
        "-1 1 58.06",
        "None 0 0.00",
        "15 0 70.01",
        "-10 1 52.50",
        "None 0 98.00",
    ]


def test_overall_kpis(deliveries):
    assert format_rows(kpis.kpi_overall(deliveries)) == ["7 3 42.86 0.80 58.22"]
    assert format_rows(kpis.kpi_overall(deliveries.limit(0))) == [
        "0 None None None None"
    ]


def test_hub_and_courier_rankings_include_null_ids(deliveries):
    assert format_rows(kpis.kpi_by_hub(deliveries)) == [
        "None 1 100.00 52.50 -10.00",
        "NORTH 2 50.00 64.50 0.00",
        "SOUTH 3 33.33 42.69 7.00",
        "WEST 1 0.00 98.00 None",
    ]
    assert format_rows(kpis.top_couriers(deliveries)) == [
        "C1 3 66.67 60.50 -3.33",
        "C2 3 33.33 42.69 7.00",
        "None 1 0.00 98.00 None",
    ]


def test_daily_hub_report_excludes_null_keys_and_uses_dimension_spelling(
    spark, deliveries
):
    dim_hub_df = table(spark, "dim_hub", [make_member("hub", 1, "Sóuth", active=0)])
    assert format_rows(kpis.kpi_daily_by_hub(deliveries, dim_hub_df)) == [
        "2024-12-28 NORTH 2 1 50.00 0.00 64.50",
        "2024-12-28 Sóuth 1 1 100.00 -1.00 58.06",
        "2024-12-30 Sóuth 2 0 0.00 15.00 35.01",
    ]


def test_weekly_change_spans_year_boundary(deliveries):
    weekly_df = (
        trends.kpi_weekly_change(deliveries)
        .filter("hub_id = 'SOUTH'")
        .orderBy("iso_year")
    )
    assert format_rows(weekly_df) == [
        "SOUTH 2024 52 1 100.00 None",
        "SOUTH 2025 1 2 0.00 -100.00",
    ]


def test_peak_load_includes_carryover_and_excludes_just_closed_deliveries(spark):
    intervals = [
        (at(days=-2), at(days=9)),
        (at(0), at(70)),
        (at(70), at(200)),
        (at(300), at(300)),
    ]
    events = [
        make_delivery(
            2 * n + step, event_type, event_ts, delivery_id=f"D{n}", hub_id="H"
        )
        for n, interval in enumerate(intervals)
        for step, (event_type, event_ts) in enumerate(zip(("assign", "drop"), interval))
    ]
    assert collect_sorted(
        hubs.hub_peak_load(table(spark, "raw_deliveries", events))
    ) == [
        ("H", date(2025, 1, 8), 1, 1, at(days=-2)),
        ("H", date(2025, 1, 10), 2, 2, at(0)),
    ]


def test_cost_at_threshold_is_not_an_outlier(spark):
    base_costs = ["-20.01", "-20", 10, 10, 10, 15, 20, 20, 20, "50", "50.01"]
    events = [make_delivery(n, base_cost=cost) for n, cost in enumerate(base_costs)]
    outliers_df = costs.cost_outliers(table(spark, "raw_deliveries", events))
    assert collect_sorted(outliers_df, "total_cost") == [
        (Decimal("-20.01"),),
        (Decimal("50.01"),),
    ]


@pytest.mark.parametrize(
    ("other_placed", "reordered"),
    [
        (at(0), 0),
        (at(5), 1),
        (at(10), 1),
        (at(days=30), 1),
        (at(days=30, milliseconds=1), 0),
    ],
)
def test_order_placed_after_its_drop_is_not_its_own_reorder(
    spark, other_placed, reordered
):
    order_events = [
        order(1, time=at(10), customer_id="C"),
        order(2, time=other_placed, customer_id="C"),
    ]
    drop = make_delivery(
        1, status="delivered", promised_drop_utc=at(-15), actual_drop_utc=at(0)
    )
    result_df = orders.reorder_after_late(
        table(spark, "raw_orders", order_events), table(spark, "raw_deliveries", [drop])
    )
    assert collect_sorted(result_df, "lateness", "total_orders", "reordered") == [
        ("late", 1, reordered)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "order_state_at_event",
        "inactive_courier_work",
        "reorder_after_late",
        "courier_history",
    ],
)
def test_splitting_hot_keys_preserves_results(spark, awkward_dir, monkeypatch, name):
    """Force skew handling on a small table by using many partitions and no minimum row count."""
    monkeypatch.setattr(sequences, "_MIN_HOT_ROWS", 0)
    columns, expected = run_sql(awkward_dir, load_plain_sql(JOBS[name]))
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": "70"}),
        mock.patch.object(
            sequences, "materialize", wraps=sequences.materialize
        ) as materialize_spy,
    ):
        assert_same_rows(
            JOBS[name](spark, awkward_dir).select(columns).collect(), expected
        )
    assert materialize_spy.called
