from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.session import session_settings
from dropmart.sources import folders
from dropmart.sources.csv_files import read_csv, write_csv
from dropmart.sources.tables import Table
from tests.rows import create_df, collect_sorted

SCHEMA = "k string, v int"


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "a table"), StructType.fromDDL(SCHEMA), **options
    )


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, SCHEMA, records)


def test_missing_table_reads_as_empty(new_table):
    assert not new_table().exists()
    assert new_table().read().columns == ["k", "v"]
    assert collect_sorted(new_table().read()) == []


def test_append_and_replace(new_table, rows):
    table = new_table()
    table.append(rows(("a", 1)))
    assert collect_sorted(table.append(rows(("a", 1), ("b", 2)))) == [
        ("a", 1),
        ("b", 2),
    ]
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 'b'"))
    assert collect_sorted(table.read()) == [("b", 2)]
    assert collect_sorted(snapshot_df) == [("a", 1), ("a", 1), ("b", 2)]
    assert [commit.number for commit in table.superseded_commits()] == [1, 2]


def test_labelled_write_is_idempotent(new_table, rows):
    table = new_table()
    table.append(rows(("a", 1)), "run-1")
    assert collect_sorted(table.append(rows(("b", 2)), "run-1")) == [("a", 1)]
    assert collect_sorted(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_create_if_absent_skips_existing_empty_table(new_table, rows):
    new_table().create_if_absent(rows())
    assert collect_sorted(new_table().create_if_absent(rows(("a", 1)))) == []


def test_failed_write_leaves_table_unchanged(new_table, rows):
    table = new_table()
    table.replace(rows(("a", 1)))
    failing_df = (
        rows(("b", 2), ("c", 3))
        .repartition(2)
        .filter("v = 2 OR raise_error('lost') IS NULL")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "run-2")
    assert collect_sorted(table.read()) == [("a", 1)]
    assert collect_sorted(table.replace(rows(("b", 2)), "run-2")) == [("b", 2)]


def test_commit_without_success_marker_is_ignored(new_table, rows):
    table = new_table()
    table.append(rows(("a", 1)), "run-1")
    (Path(urlparse(table.commits()[0].path).path) / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == []
    table.append(rows(("a", 1)), "run-1")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_keyed_table_returns_latest_row_per_key(new_table, rows):
    table = new_table(key=["k"])
    table.append(rows(("kept", 0), (None, 0)))
    for version in range(11):
        table.append(rows(("a", version), (None, -version)))
    expected = [(None, -10), ("a", 10), ("kept", 0)]
    assert collect_sorted(table.read()) == expected
    table.compact()
    assert collect_sorted(table.read()) == expected
    assert len(table.superseded_commits()) == 12


def test_retention_preserves_latest_labelled_commit(new_table, rows):
    table = new_table()
    table.append(rows(("a", 1)), "run-1")
    table.append(rows(("b", 2)), "run-2")
    table.compact()
    assert [commit.label for commit in table.superseded_commits()] == ["run-1"]


def test_history_is_base_snapshot_until_table_is_replaced(new_table, rows, tmp_path):
    rows(("old", 0)).write.parquet(str(tmp_path / "history"))
    table = new_table(history=str(tmp_path / "history"))
    table.append(rows(("new", 1)))
    assert collect_sorted(table.read()) == [("new", 1), ("old", 0)]
    assert collect_sorted(new_table().read()) == [("new", 1), ("old", 0)]
    assert collect_sorted(table.read(since=1)) == [("new", 1)]
    table.compact()
    assert collect_sorted(table.read()) == [("new", 1), ("old", 0)]


def test_scratch_tables_use_shared_checkpoint_dir(spark, rows):
    materialized_df = folders.materialize(rows(("a", 1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in file for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(spark)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text(',"\\\r\n\t #a'), min_size=40))
@example(
    [None, "", " ", '""', '"', "\\N", "null", " a ", "a\r\nb", "\r", "#", "a\\", "हब📦"]
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("csv") / "export")
    df = create_df(
        spark, "a string, n int, z string", [(t, n, t) for n, t in enumerate(texts)]
    )
    write_csv(df, export_dir)
    assert collect_sorted(read_csv(spark, export_dir, df.schema)) == collect_sorted(df)


def test_csv_has_header_and_distinguishes_null_from_empty_string(spark, tmp_path):
    row = (None, "", datetime(2025, 3, 9, 2, 30, 0, 1), Decimal("-0.10"))
    df = create_df(
        spark, "a string, b string, t timestamp_ntz, cost decimal(15,2)", [row]
    )
    write_csv(df.coalesce(1), str(tmp_path / "export"))
    (file,) = (tmp_path / "export").glob("*.csv")
    assert file.read_text() == 'a,b,t,cost\n,"",2025-03-09 02:30:00.000001,-0.10\n'
    assert collect_sorted(read_csv(spark, str(file), df.schema)) == [row]


def test_export_does_not_overwrite_existing_dir(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1).select(F.col("id")), str(tmp_path))


def test_scratch_exit_deletes_temp_tables_and_keeps_results(spark, rows):
    with folders.Scratch(spark) as scratch:
        temp_df = scratch.store(rows(("a", 1)))
        result_df = scratch.result(temp_df)
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert collect_sorted(result_df) == [("a", 1)]


def test_overlapping_session_settings_can_exit_out_of_order(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    first, second = (session_settings(spark, {conf_key: value}) for value in ("1", "2"))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "2"
    assert spark.conf.get(conf_key, None) is None
