"""Test the jobs on realistic tables, comparing leading columns to reference SQL where possible."""

from pathlib import Path

import duckdb
import pytest

from dropmart.llm import jobs
from dropmart.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.comparing import assert_same_rows
from tests.rows import collect_sorted


@pytest.fixture(autouse=True)
def larger_blocks(monkeypatch):
    monkeypatch.setattr("dropmart.llm.arrays.BLOCK_BYTES", 200_000)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archive_pages, "archived_payloads"),
        (jobs.benchmark_contamination, "verbatim_leaks"),
        (jobs.similar_document_groups, "shingle_components"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    query = (Path(jobs.__file__).with_name("sql") / f"{statement}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        columns = result.columns
        expected = result.fetchall()
    actual_df = job(spark, sample_dir)
    assert actual_df.columns[: len(columns)] == columns
    assert_same_rows(actual_df.select(columns).collect(), expected)


@pytest.mark.parametrize(
    ("job", "caught"), [(jobs.rule_quality, 0.9), (jobs.perplexity_quality, 0.6)]
)
def test_quality_predictions_match_labels(spark, sample_dir, job, caught):
    predictions_df = job(spark, sample_dir).select("doc_id", "kept")
    predictions_df = predictions_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        predictions_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    (_, bad_pass_rate), (_, good_pass_rate) = collect_sorted(pass_rates_df)
    assert good_pass_rate > 0.95 and bad_pass_rate < 1 - caught
