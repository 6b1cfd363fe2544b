"""Schemas and readers for the corpus input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dropmart.sources.inputs import input_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(input_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as good quality and not flagged as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
