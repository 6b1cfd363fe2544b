import pytest

from dropmart.plans import jobs
from dropmart.plans.warehouse import Warehouse
from dropmart.sources.inputs import read_table
from tests.rows import (
    at,
    make_delivery,
    make_message,
    order,
    table,
    collect_sorted,
    write_inputs,
)


def test_ingest_deduplicates_against_initial_log_across_input_dirs(spark, tmp_path):
    first_dir = write_inputs(
        tmp_path / "monday",
        raw_deliveries=[make_delivery(1)],
        delivery_feed=[make_message(1, make_delivery(2))],
    )
    second_dir = write_inputs(
        tmp_path / "tuesday", delivery_feed=[make_message(2, make_delivery(1))]
    )
    for data_dir in (first_dir, second_dir):
        jobs.ingest_deliveries(spark, data_dir, str(tmp_path))
    log_df = Warehouse(spark, str(tmp_path)).read("raw_deliveries")
    assert collect_sorted(log_df, "delivery_id") == [("D1",), ("D2",)]
