"""Helpers for document keys, tokenization and joining operator results back to input rows.

A *document* is a pair of ``doc_id`` and ``text``, either of which may be null. Rows that match on
both are the same document and get the same result. Rows with the same id but different text are
separate documents, distinguished by ``text_hash``. Operators select only the columns they need,
which avoids name collisions with other input columns.

A *word* is a run of characters other than ASCII whitespace. A null text has no words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.operators.joins import join_summary

DOCUMENT_KEY = ["doc_id", "text_hash"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPARTITION_THRESHOLD_BYTES = 4 << 20


def split_words(text: str | Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def select_keyed_text(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the document key, ``text`` and any additional ``columns``."""
    return docs.select(*_key_columns(), "text", *columns)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on the document key, preserving all input columns."""
    remaining_docs = join_summary(
        pack_rows(docs), excluded_docs.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_anti"
    )
    return remaining_docs.select("row.*")


def replace_text(row: Column, text: Column, docs: DataFrame) -> Column:
    """Replace ``text`` in a packed row of ``docs`` and update ``n_chars`` if present."""
    row = row.withField("text", text)
    if "n_chars" not in docs.columns:
        return row
    return row.withField(
        "n_chars", F.length(text).try_cast(docs.schema["n_chars"].dataType)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is too small for the input splits to use all cores."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        < df.sparkSession.sparkContext.defaultParallelism * _REPARTITION_THRESHOLD_BYTES
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to the default parallelism so that it uses all cores."""
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_partitions) if is_small(df) else df


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
