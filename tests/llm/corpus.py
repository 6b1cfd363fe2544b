"""Builders for small test corpora. All words, texts and ids are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.tables import CORPUS_TABLES
from tests.rows import create_df

_SYLLABLES = "ba ce di fo gu ha jé ki lo mu na pe qui ro sü ta ve wi xo zu".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(_VOCABULARY) + 3)]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "text_hash",
        "key",
        "size",
        "words",
        "digest",
        "start",
        "count",
        "fold",
        "block",
    ),
    *("_place", "_summary_doc_id", "kept", "runs", "lines", "payload", "with.dot"),
)


def words(rng: Random, num_words: int) -> list[str]:
    """Sample words from a Zipf distribution over the vocabulary."""
    return rng.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=num_words)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate text with ten words per sentence and five sentences per line."""
    separators = [
        ".\n" if n % 50 == 49 else ". " if n % 10 == 9 else " "
        for n in range(num_words)
    ]
    return "".join(
        word + sep for word, sep in zip(words(rng, num_words), separators)
    ).strip()


def split(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' tokenization."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and long texts, unusual characters, duplicate rows and ids."""
    rng = Random(99)
    duplicate_row = (904, generate_text(rng, 70), "en", "a")
    return [
        (900, None, None, None),
        (901, "", "en", "a"),
        (902, " \t\r\n\v\f ", None, "b"),
        (903, "Ünï code 😀 \x00 x\x1cy\x85z\r\n" + "w" * 300, "xx", None),
        duplicate_row,
        duplicate_row,
        (904, generate_text(rng, 60), "en", "a"),
        (None, generate_text(rng, 80), "en", "b"),
        (None, None, None, None),
        (-905, generate_text(rng, 20_000), "en", "c"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    full_rows = [
        (*(*row, "en", "a")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_df(spark, CORPUS_TABLES["documents"], full_rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.rows.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
