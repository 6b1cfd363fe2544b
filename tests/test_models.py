"""Tests for the models using exact solutions, holdout data and degenerate inputs."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropmart.models import forecast, jobs, late_risk, trip_time
from dropmart.models.anomalies import hub_day_anomalies
from dropmart.models.effects import model_table
from dropmart.sources.inputs import read_valid
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    at,
    make_delivery,
    create_df,
    table,
    collect_sorted,
    values,
    write_inputs,
)

TIMED_DROPS_SQL = """
    SELECT *, (actual_drop_utc > promised_drop_utc)::INT AS is_late
    FROM raw_deliveries
    WHERE is_valid = 1 AND event_type = 'drop' AND is_late IS NOT NULL
"""

TRIPS_SQL = """
    SELECT
        delivery_id,
        min(event_ts_utc) FILTER (event_type = 'pickup') AS picked_up_at,
        date_sub('microsecond', picked_up_at, min(actual_drop_utc)) / 6e7 AS minutes
    FROM raw_deliveries
    WHERE is_valid = 1
    GROUP BY delivery_id
    HAVING minutes > 0
"""

VOLUMES_SQL = """
    SELECT hub_id, promised_drop_utc::DATE, count(DISTINCT delivery_id)
    FROM raw_deliveries
    WHERE is_valid = 1 AND hub_id IS NOT NULL AND promised_drop_utc IS NOT NULL
    GROUP BY ALL
"""

REALISTIC_FIXTURES = ["sample_dir", "large_dir"]
EDGE_CASE_FIXTURES = ["awkward_dir", "empty_dir"]


def fetch(data_dir, columns, subquery, condition="true"):
    return run_sql(data_dir, f"SELECT {columns} FROM ({subquery}) WHERE {condition}")[1]


@pytest.mark.parametrize("inputs", REALISTIC_FIXTURES + EDGE_CASE_FIXTURES)
def test_late_risk_beats_base_rate_on_holdout(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    predictions = collect_sorted(jobs.late_risk_model(spark, data_dir))
    holdout_filter = "promised_drop_utc >= '2025-02-01'"
    expected = fetch(
        data_dir, "raw_delivery_id, is_late", TIMED_DROPS_SQL, holdout_filter
    )
    assert [row[:2] for row in predictions] == sorted(expected)
    assert all(0 <= risk <= 1 for _, _, risk in predictions)
    if inputs in REALISTIC_FIXTURES:
        ((base_rate,),) = fetch(
            data_dir, "avg(is_late)", TIMED_DROPS_SQL, f"NOT {holdout_filter}"
        )
        _, is_late, risk = np.array(predictions).T
        assert np.mean((is_late - risk) ** 2) < 0.85 * np.mean(
            (is_late - base_rate) ** 2
        )


@pytest.mark.parametrize("inputs", REALISTIC_FIXTURES + EDGE_CASE_FIXTURES)
def test_trip_time_beats_median_baseline_on_holdout(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    predictions = collect_sorted(jobs.trip_time_model(spark, data_dir))
    holdout_filter = "picked_up_at >= '2025-02-01'"
    expected = fetch(data_dir, "delivery_id, minutes", TRIPS_SQL, holdout_filter)
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 <= minutes < math.inf for _, _, minutes in predictions)
    if inputs in REALISTIC_FIXTURES:
        ((median,),) = fetch(
            data_dir, "median(minutes)", TRIPS_SQL, f"NOT {holdout_filter}"
        )
        actual, predicted = np.array([row[1:] for row in predictions]).T
        assert np.mean(abs(actual - predicted)) < 0.7 * np.mean(abs(actual - median))


@pytest.mark.parametrize("training_trips", [0, 1, 3])
def test_models_handle_little_or_no_training_data(spark, tmp_path, training_trips):
    events = []
    for n, start in enumerate([at()] * training_trips + [at(days=40)]):
        timestamps = {
            "promised_drop_utc": start,
            "actual_drop_utc": start + (at(20) - at()),
        }
        for step, event_type in enumerate(("pickup", "drop")):
            events.append(
                make_delivery(
                    2 * n + step, event_type, start, delivery_id=f"T{n}", **timestamps
                )
            )
    data_dir = write_inputs(tmp_path, raw_deliveries=events)
    (risk,) = values(jobs.late_risk_model(spark, data_dir), "late_probability")
    (minutes,) = values(jobs.trip_time_model(spark, data_dir), "predicted_minutes")
    assert 0.5 <= risk <= 1
    assert minutes == pytest.approx(20) if training_trips else 0 < minutes < math.inf


def test_saved_models_score_unlabelled_rows(spark, sample_dir, tmp_path):
    deliveries_df = read_valid(spark, sample_dir, "raw_deliveries")

    risks_df = jobs.late_risk_model(spark, sample_dir, str(tmp_path)).drop("is_late")
    dispatches_df = late_risk.get_completed_drops(deliveries_df).join(
        risks_df, "raw_delivery_id", "left_semi"
    )
    weights_df = model_table(spark, str(tmp_path / "late_risk_model")).read()
    orders_df = read_valid(spark, sample_dir, "raw_orders")
    rescored_df = late_risk.score_late_risk(
        weights_df, dispatches_df.drop("is_late"), orders_df
    )
    assert_same_rows(
        collect_sorted(rescored_df, *risks_df.columns), collect_sorted(risks_df)
    )

    trip_times_df = jobs.trip_time_model(spark, sample_dir, str(tmp_path)).drop(
        "actual_minutes"
    )
    pickups_df = trip_time.get_completed_trips(deliveries_df).join(
        trip_times_df, "delivery_id", "left_semi"
    )
    weights_df = model_table(spark, str(tmp_path / "trip_time_model")).read()
    rescored_df = trip_time.score_trip_time(
        weights_df, pickups_df.drop("actual_minutes")
    )
    assert_same_rows(
        collect_sorted(rescored_df, *trip_times_df.columns),
        collect_sorted(trip_times_df),
    )


@pytest.mark.parametrize("inputs", ["large_dir", *EDGE_CASE_FIXTURES])
def test_forecast_beats_trailing_mean_baseline(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    cutoff = date(2025, 2, 15)
    volumes = {
        (hub, day): volume for hub, day, volume in run_sql(data_dir, VOLUMES_SQL)[1]
    }
    trailing_means = defaultdict(float)
    for (hub, day), volume in volumes.items():
        if day < cutoff:
            trailing_means[hub] += volume / 28 * ((cutoff - day).days <= 28)

    rows = collect_sorted(jobs.hub_volume_forecast(spark, data_dir))
    days = [date(2025, 2, day) for day in range(15, 29)]
    expected = [
        (hub, day, volumes.get((hub, day), 0))
        for hub in sorted(trailing_means)
        for day in days
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] < math.inf for row in rows)
    if inputs in REALISTIC_FIXTURES:
        squared_error = sum(
            (actual - predicted) ** 2 for _, _, actual, predicted in rows
        )
        assert squared_error < 0.85 * sum(
            (actual - trailing_means[hub]) ** 2 for hub, _, actual, _ in rows
        )


def test_forecast_has_no_future_data_leakage(spark, sample_dir):
    deliveries_df = read_valid(spark, sample_dir, "raw_deliveries")
    cutoff = date(2025, 2, 15)
    history_df = deliveries_df.filter(F.to_date("promised_drop_utc") < cutoff)
    with_future_data, without_future_data = (
        collect_sorted(forecast.backtest_forecast(df, cutoff, 14).drop("actual_volume"))
        for df in (deliveries_df, history_df)
    )
    assert_same_rows(with_future_data, without_future_data)


@pytest.mark.parametrize("inputs", ["large_dir", "awkward_dir"])
def test_adjusted_rates_match_closed_form_ridge_regression(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    ids_not_null = "hub_id IS NOT NULL AND courier_id IS NOT NULL"
    drops = fetch(
        data_dir,
        "hub_id, courier_id, 100 - 100 * is_late",
        TIMED_DROPS_SQL,
        ids_not_null,
    )
    members = sorted({pair for row in drops for pair in zip(("hub", "courier"), row)})
    member_index = {member: index for index, member in enumerate(members)}
    gram_matrix = np.zeros((len(members), len(members)))
    score_sums = np.zeros(len(members))
    for hub, courier, score in drops:
        pair = [member_index["hub", hub], member_index["courier", courier]]
        gram_matrix[np.ix_(pair, pair)] += 1
        score_sums[pair] += score
    counts = gram_matrix.diagonal()
    mean = np.mean([row[2] for row in drops])
    effects = np.linalg.solve(
        gram_matrix + 10 * np.eye(len(members)), score_sums - counts * mean
    )
    expected = [
        (*member, int(count), total / count, mean + effect)
        for member, count, total, effect in zip(members, counts, score_sums, effects)
    ]
    assert_same_rows(
        collect_sorted(jobs.adjusted_on_time_rates(spark, data_dir)), expected
    )


@pytest.mark.parametrize("inputs", REALISTIC_FIXTURES)
def test_segments_form_compact_clusters(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    rows = collect_sorted(jobs.courier_segments(spark, data_dir))
    profiles = fetch(
        data_dir,
        "courier_id, count(*), avg(1 - is_late), avg(distance_km)",
        TIMED_DROPS_SQL,
        "courier_id IS NOT NULL AND distance_km IS NOT NULL GROUP BY courier_id",
    )
    assert_same_rows([row[:4] for row in rows], profiles)

    features = np.array([(math.log(row[1]), row[2], row[3]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows]) - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize("distances", [[2, 2, 2], [2, 2, 9]])
def test_couriers_with_identical_features_share_a_segment(spark, tmp_path, distances):
    timestamps = {"promised_drop_utc": at(), "actual_drop_utc": at()}
    drops = [
        make_delivery(n, courier_id=f"C{n}", distance_km=km, **timestamps)
        for n, km in enumerate(distances)
    ]
    segments_df = jobs.courier_segments(
        spark, write_inputs(tmp_path, raw_deliveries=drops)
    )
    assert collect_sorted(segments_df, "avg_km", "segment") == [
        (km, 1 + (km > 2)) for km in distances
    ]


@pytest.mark.parametrize(
    "job", [jobs.adjusted_on_time_rates, jobs.courier_segments, jobs.hub_day_anomalies]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_flags_only_injected_volume_delay_and_cost_anomalies(spark):
    rng, events = Random(11), []
    outage_day = 20
    delay_spike_day = 33
    cost_spike_day = 47
    for day in range(70):
        mean_volume = 60 if at(days=day).isoweekday() > 5 else 30
        for _ in range(
            0 if day == outage_day else round(rng.gauss(mean_volume, mean_volume**0.5))
        ):
            delay = rng.gauss(25 if day == delay_spike_day else -5, 10)
            cost = rng.uniform(40, 90) * (2 if day == cost_spike_day else 1)
            events.append(
                make_delivery(
                    len(events),
                    time=at(days=day),
                    hub_id=rng.choice(["HUB", "hub"]),
                    promised_drop_utc=at(days=day),
                    actual_drop_utc=at(round(delay), days=day),
                    base_cost=round(cost, 2),
                )
            )
    events.append(make_delivery(len(events), time=datetime(2025, 2, 1), hub_id="typo"))
    scores_df = hub_day_anomalies(table(spark, "raw_deliveries", events))
    assert scores_df.filter("hub_id = 'HUB'").count() == 70
    assert collect_sorted(scores_df.filter("is_anomaly"), "full_date", "reasons") == [
        (at(days=outage_day).date(), "volume_drop"),
        (at(days=delay_spike_day).date(), "unusually_late"),
        (at(days=cost_spike_day).date(), "unusually_costly"),
    ]


@pytest.mark.parametrize("inputs", ["large_dir", "awkward_dir"])
def test_anomalies_are_rare(spark, request, inputs):
    flags = values(
        jobs.hub_day_anomalies(spark, request.getfixturevalue(inputs)), "is_anomaly"
    )
    assert np.mean(flags) < 0.02
    assert any(flags) or inputs == "awkward_dir"


def test_future_dated_drop_does_not_affect_other_scores(spark, sample_dir):
    deliveries_df = read_valid(spark, sample_dir, "raw_deliveries")
    future_drop = make_delivery(
        1, time=at(days=400), hub_id="HUB-VELMURA", ingest_ts_ist=at()
    )
    scores_df = hub_day_anomalies(
        deliveries_df.unionByName(table(spark, "raw_deliveries", [future_drop]))
    )
    is_future_date = F.col("full_date") == at(days=400).date()
    assert collect_sorted(scores_df.filter(is_future_date), "drops", "reasons") == [
        (1, "future_date")
    ]
    assert_same_rows(
        scores_df.filter(~is_future_date).collect(),
        hub_day_anomalies(deliveries_df).collect(),
    )


def test_hub_with_single_drop_is_scored(spark):
    timestamps = {"promised_drop_utc": at(), "actual_drop_utc": at(5)}
    events_df = table(
        spark,
        "raw_deliveries",
        [make_delivery(1, hub_id="H", base_cost=9, **timestamps)],
    )
    scores = collect_sorted(
        hub_day_anomalies(events_df), "volume_score", "delay_score", "cost_score"
    )
    assert scores == [(0, 0, 0)]


def test_forecast_gives_old_history_nonzero_weight(spark):
    start = date(2025, 2, 15)
    history = [("steady", start - timedelta(days=age), 10) for age in range(1, 301)]
    history += [("closed", start - timedelta(days=400), 300)]
    history_df = create_df(
        spark, "hub_id string, full_date date, volume bigint", history
    )
    closed, steady = collect_sorted(
        forecast.forecast_volumes(history_df, start, 1), "forecast_volume"
    )
    assert 0 < closed[0] < 0.001 and steady[0] == pytest.approx(10, rel=0.001)
