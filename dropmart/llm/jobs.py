"""Jobs that run each corpus operator on a full table from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.decontamination import score_contamination
from dropmart.llm.deleted_interpolation import score_documents
from dropmart.llm.jaccard_join import SimilarityConfig, similarity_components
from dropmart.llm.licenses import scan_licenses
from dropmart.llm.mixing import MixConfig, cycled_weights, plan_mix
from dropmart.llm.quality_classifier import classify_documents
from dropmart.llm.quality_rules import label_documents
from dropmart.llm.substring_dedup import deduplicate_passages
from dropmart.llm.tables import read_corpus_table, read_trusted_ids
from dropmart.llm.warc import read_archives, write_archives
from dropmart.sources.folders import resolve_output_folder

TRAINING_MIX = MixConfig(cycled_weights([5, 2, 1]), scale=1.5, max_epochs=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return score_contamination(_read_documents(spark, data_dir), items)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and score its quality by a weighted vote of the rules."""
    return label_documents(_read_documents(spark, data_dir)).verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(_read_documents(spark, data_dir), TRAINING_MIX)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_read_documents(spark, data_dir), held_out).scores


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    similarity = SimilarityConfig(shingle_words=4, percent=85)
    return similarity_components(_read_documents(spark, data_dir), similarity).drop(
        "text_hash"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages from each document if they already occur earlier in the corpus."""
    return deduplicate_passages(_read_documents(spark, data_dir))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document by perplexity under a model trained on trusted documents."""
    trusted_ids = read_trusted_ids(spark, data_dir)
    return classify_documents(_read_documents(spark, data_dir), trusted_ids).drop(
        "text_hash"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
