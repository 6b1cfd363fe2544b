"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables, and
returns the retained rows of ``docs`` with all their columns. Empty input produces empty output,
and long texts are not truncated. A null id, language or source is treated as a regular value. Rows
without words are dropped by the first and last stages and pass through the others. Duplicate rows
are deduplicated by the second stage; the other stages treat all copies identically.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from dropmart.llm.decontamination import drop_contaminated
from dropmart.llm.jaccard_join import drop_near_duplicates
from dropmart.llm.jobs import TRAINING_MIX
from dropmart.llm.mixing import mix_documents
from dropmart.llm.quality_classifier import drop_low_quality_documents
from dropmart.llm.substring_dedup import drop_repeated_passages
from dropmart.llm.tables import read_corpus_table, read_trusted_ids
from dropmart.session import get_session
from dropmart.sources.folders import resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or exceed their language's perplexity threshold."""
    return drop_low_quality_documents(docs, read_trusted_ids(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of long repeated passages; drop documents left empty."""
    return drop_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, with one row per sampled document and ``epoch``."""
    return mix_documents(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new ``out_dir/<stage>`` folder."""
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_folder}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_folder}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session(), *sys.argv[1:])
