from datetime import date, datetime
from decimal import Decimal

import pytest
from dropmart.operators.calendar import build_date_dimension
from dropmart.plans import archive, jobs, restatement
from dropmart.plans.warehouse import STAR_TABLES, Warehouse
from dropmart.quality.jobs import flag_delivery_events
from dropmart.reports.star import fact_detail
from dropmart.sources.csv_files import read_csv
from dropmart.sources.inputs import read_table
from tests.rows import (
    at,
    make_delivery,
    make_courier_edit,
    make_member,
    order,
    table,
    collect_sorted,
    write_inputs,
)


def read_star_tables(warehouse):
    return {
        name: collect_sorted(warehouse.read(name).drop("created_at"))
        for name in STAR_TABLES
    }


@pytest.mark.parametrize("job", [jobs.load_dim_hub, jobs.load_dim_courier])
def test_dimension_load_keeps_existing_keys_and_adds_higher_keys(
    spark, sample_dir, tmp_path, job
):
    existing_rows = collect_sorted(
        read_table(spark, sample_dir, job.__name__.removeprefix("load_"))
    )
    loaded_rows = list(map(tuple, job(spark, sample_dir, str(tmp_path)).collect()))
    keys = [row[0] for row in loaded_rows]
    assert keys == sorted(set(keys))
    assert loaded_rows[: len(existing_rows)] == [
        (*row[:4], False) for row in existing_rows
    ]
    assert {row[2:] for row in loaded_rows[len(existing_rows) :]} == {(None, 1, True)}
    assert collect_sorted(job(spark, sample_dir, str(tmp_path))) == [
        (*row[:4], False) for row in loaded_rows
    ]


def test_build_warehouse_raises_on_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.build_warehouse(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("promised_days", "cover_promised", "expected"),
    [
        ([2], False, [2]),
        ([1, 3], False, [1]),
        ([1, 3], True, [1, 2, 3]),
        ([None], True, []),
    ],
)
def test_date_dimension_ends_at_last_drop(
    spark, promised_days, cover_promised, expected
):
    events = [
        make_delivery(
            1, promised_drop_utc=d and datetime(2025, 1, d), actual_drop_utc=at(days=-9)
        )
        for d in promised_days
    ]
    dim_date_df = build_date_dimension(
        table(spark, "raw_deliveries", events), cover_promised=cover_promised
    )
    assert collect_sorted(dim_date_df, "day_of_month") == [(day,) for day in expected]


def test_courier_upsert_preserves_keys_and_is_idempotent(spark, tmp_path):
    updates = [
        make_courier_edit(1, "c1", at(9), "Old"),
        make_courier_edit(2, "Ç1", at(), None, 0),
        make_courier_edit(3, "c2", at(), "New"),
    ]
    existing_couriers = [make_member("courier", 4, "C1", "Ada")]
    input_dir = write_inputs(
        tmp_path / "in", dim_courier=existing_couriers, courier_updates=updates
    )
    warehouse = Warehouse(spark, str(tmp_path))

    updated, inserted = collect_sorted(
        jobs.upsert_couriers(spark, input_dir, warehouse.root)
    )
    assert updated == (4, "C1", None, 0, "updated")
    assert inserted[0] > 4 and inserted[1:] == ("c2", "New", 1, "inserted")
    stored_rows = collect_sorted(warehouse.read("dim_courier"))
    assert stored_rows[0][-1] == existing_couriers[0]["created_at"]

    rerun_df = jobs.upsert_couriers(spark, input_dir, warehouse.root)
    assert collect_sorted(rerun_df, "outcome") == [("unchanged",)] * 2
    assert collect_sorted(warehouse.read("dim_courier")) == stored_rows


def test_exported_views_round_trip_through_csv(spark, awkward_dir, tmp_path):
    jobs.export_views_csv(spark, awkward_dir, str(tmp_path))
    export_dirs = list(tmp_path.glob("exports/*/vw_*"))
    assert len(export_dirs) == 4
    for export_dir in export_dirs:
        view_df = spark.table(export_dir.name)
        assert collect_sorted(
            read_csv(spark, str(export_dir), view_df.schema)
        ) == collect_sorted(view_df)


def test_republishing_replaces_views(spark, awkward_dir, empty_dir):
    jobs.publish_sql_views(spark, awkward_dir)
    assert spark.sql("SELECT * FROM vw_recent_raw").count() > 0
    jobs.publish_sql_views(spark, empty_dir)
    assert spark.sql("SELECT * FROM vw_recent_raw").count() == 0


def test_archive_read_prunes_date_partitions(spark, awkward_dir, tmp_path):
    for _ in range(2):
        jobs.archive_raw_by_day(spark, awkward_dir, str(tmp_path))
    archive_table = archive.archive_table(spark, str(tmp_path))
    raw_df = read_table(spark, awkward_dir, "raw_deliveries")
    assert collect_sorted(archive_table.read().drop("event_day")) == collect_sorted(
        raw_df
    )

    # Corrupt partitions outside the date range so the read fails unless they are pruned.
    out_of_range_files = list(tmp_path.glob("*/*/event_day=2024-*/*.parquet"))
    assert out_of_range_files
    for file in out_of_range_files:
        file.write_text("not Parquet")
    january_df = archive.read_days(archive_table, date(2025, 1, 1), date(2025, 1, 31))
    assert collect_sorted(january_df.drop("event_day")) == collect_sorted(
        raw_df.filter("month(event_ts_utc) = 1")
    )


def test_restatement_writes_only_days_with_new_events(spark, tmp_path):
    def restate(*days_and_delays):
        events = [
            make_delivery(
                1, promised_drop_utc=at(days=day), actual_drop_utc=at(delay, days=day)
            )
            for day, delay in days_and_delays
        ]
        return restatement.restate(report_table, table(spark, "raw_deliveries", events))

    report_table = restatement.daily_report_table(spark, str(tmp_path))
    initial_batch = [(0, 0), (1, 0)]
    late_batch = [(1, 5), (1, 0), (2, 0)]
    restate(*initial_batch)
    changes_df = restate(*initial_batch, *late_batch)
    assert collect_sorted(changes_df) == [
        (date(2025, 1, 11), 1, 3, 1, 2, 100, Decimal("66.67"))
    ]
    assert report_table.read_commits(report_table.commits()[-1]).count() == 2
    assert (
        collect_sorted(restate(*initial_batch, *late_batch)) == []
        and len(report_table.commits()) == 2
    )
    restate(*late_batch)
    assert collect_sorted(report_table.read(), "total") == [(1,), (2,)]
