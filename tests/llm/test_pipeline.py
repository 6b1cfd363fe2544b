from random import Random

import pytest

import corpus_pipeline
from dropmart.llm.tables import CORPUS_TABLES
from dropmart.sources.folders import materialize
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    split,
    with_clashing_columns,
)
from tests.rows import create_df


def write_tables(spark, data_dir, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        df = create_df(spark, CORPUS_TABLES[name], rows_by_table.get(name, []))
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    random = Random(10)
    clean_rows = [
        (n, generate_text(random, 300), "en", "abc"[n % 3]) for n in range(100)
    ]
    benchmark_text = generate_text(random, 30)
    unique_text = generate_text(random, 200)
    dirty_rows = [
        (200, generate_text(random, 300).replace(" ", "### ")),
        (201, clean_rows[1][1]),
        (202, clean_rows[2][1] + " one more"),
        (203, unique_text + "\n" + " ".join(split(clean_rows[3][1])[100:160])),
        (204, " ".join(split(clean_rows[4][1])[:200])),
        (205, generate_text(random, 200) + " " + benchmark_text),
    ]
    labels = [(n, 1, 0) for n in range(10, 90)] + [
        (200, 0, 0),
        (5, None, None),
        (None, 1, 0),
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text), (2, None)]
    )
    docs_df = with_clashing_columns(
        documents(spark, clean_rows + dirty_rows + edge_case_rows())
    )

    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes
        snapshots.append(docs_df.collect())

    ids = [{row.doc_id for row in snapshot} for snapshot in snapshots]
    removed_ids = [before - after for before, after in zip(ids, ids[1:-1])]
    assert removed_ids == [{200, 900, 901, 902}, {201, 202}, {204}, {205}]
    *_, retained, mixed = snapshots
    expected = {row[:2] for row in clean_rows + edge_case_rows() if split(row[1])} | {
        (203, unique_text)
    }
    assert len(retained) == len(expected) and {row[:2] for row in retained} == expected
    assert all(
        row.n_chars == len(row.text) and row[5:] == CLASHING_COLUMNS for row in retained
    )
    retained_words, mixed_words = (
        sum(len(split(row.text)) for row in rows) for rows in (retained, mixed)
    )
    assert mixed_words == pytest.approx(1.5 * retained_words, abs=2)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path), str(tmp_path / "out")
    )
    assert mixed_df.isEmpty()
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    output_dirs = {path.name for path in (tmp_path / "out").iterdir()}
    assert output_dirs == {name for name, _ in corpus_pipeline.STAGES}
