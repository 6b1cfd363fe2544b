import csv

import pytest

from dropmart.catalog import JOBS
from dropmart.cli import main
from dropmart.plans.warehouse import Warehouse
from tests.rows import values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_can_be_saved_as_csv(spark, sample_dir, tmp_path):
    main(["top_couriers", sample_dir, "--k", "3", "--csv", str(tmp_path / "top")])
    (csv_path,) = (tmp_path / "top").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        saved_ids = [row["courier_id"] for row in csv.DictReader(csv_file)]
    assert (
        saved_ids == values(JOBS["top_couriers"](spark, sample_dir), "courier_id")[:3]
    )


def test_job_writes_tables_to_output_dir(spark, sample_dir, tmp_path, capsys):
    main(
        [
            "stage_if_absent",
            sample_dir,
            "--out-dir",
            str(tmp_path),
            "--cutoff",
            "2024-11-01",
        ]
    )
    assert "base_cost_sum" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path)).read("stg_deliveries").count() > 0


def test_report_warehouse_needs_only_warehouse_dir(spark, empty_dir, tmp_path, capsys):
    main(["load_fact_delivery", empty_dir, "--out-dir", str(tmp_path)])
    main(["report_warehouse", str(tmp_path), "--report", "reconcile_counts"])
    assert "staging_rows" in capsys.readouterr().out
