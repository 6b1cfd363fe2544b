"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file, a header or one sentence of a page. Each text is therefore split into
*clauses* at punctuation and line breaks, and is compared as a whole, by paragraph, by line and by
every span of consecutive clauses that is short enough to match a template.

Sets of sizes a and b can only reach a coefficient of t if they share ``t / (2 - t)`` of each, so
``t / (2 - t) <= a / b <= (2 - t) / t``. Only texts that contain that fraction of some template are
split. Each template is indexed under the size buckets within these bounds, so joining on the bucket
pairs a passage only with the templates that it could match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    repartition_small_input,
)
from dropmart.llm.license_templates import TEMPLATES, LicenseTemplate
from dropmart.operators.joins import join_summary
from dropmart.session import create_single_row_df
from dropmart.sources.folders import materialize

# The join key is a logarithmic size bucket, each about 10% wide.
_BUCKETS_PER_LOG_UNIT = 10

# Remove differences between copies of a licence: copyright statements and spelling variants.
_NORMALISATION_RULES = {
    r"copyright +(?:\(c\)|©|\d{4})[^\n]*?(?:\.(?= )|(?=\n|$))": "",
    "licenc(?=e|ing)": "licens",
    "https://": "http://",
}
_WORD_OR_VERSION = r"\p{L}+|\d+(?:\.\d+)?"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_CLAUSE_END = r"(?<!\d)\.|\.(?!\d)|[!?,;:|()\[\]<>\"·•–—]| - "


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect the licences declared in the text of each input row.

    Case, punctuation, comment markers and copyright statements are ignored. Each passage counts
    only for its best template, and is discarded if better matches cover it. Ties are broken by the
    longer template, then by identifier. Null or empty texts have no matches, and duplicate rows
    each get the result. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.

    The output columns are ``doc_id``, the ``license`` and ``dice`` of the best match (null if there
    is none), and ``licenses``, a sorted array of all detected licences.
    """
    templates_df = _tokenize_templates(docs, templates)
    min_overlap = min_dice / (2 - min_dice)
    texts = repartition_small_input(select_keyed_text(docs))
    candidates = join_summary(
        texts,
        materialize(_filter_candidate_texts(texts, templates_df, min_overlap)),
        DOCUMENT_KEY,
    )
    max_words = templates_df.agg(F.max(_max_passage_words(min_overlap))).first()[0] or 0
    passages = (
        _build_passages(materialize(_split_clauses(candidates)), max_words)
        .select(
            *DOCUMENT_KEY, "first", "last", _bigrams(F.col("words")).alias("bigrams")
        )
        .withColumn("size_class", _size_bucket(F.size("bigrams")))
    )
    passage_size = F.size("bigrams")
    template_size = F.size("template_bigrams")
    total_size = passage_size + template_size
    dice = 2 * F.size(F.array_intersect("bigrams", "template_bigrams")) / total_size
    within_bounds = 2 * F.least(passage_size, template_size) / total_size >= min_dice
    match = F.struct((-dice).alias("negated_dice"), -template_size, "license")
    matches = (
        passages.join(
            F.broadcast(_build_template_index(templates_df, min_overlap)), "size_class"
        )
        .filter(F.when(within_bounds, dice >= min_dice))
        .groupBy(*DOCUMENT_KEY, "first", "last")
        .agg(F.min(match).alias("match"))
        .withColumn("place", F.explode(F.sequence("first", "last")))
        .groupBy(*DOCUMENT_KEY, "place")
        .agg(F.min("match").alias("match"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("match").alias("best"),
            F.collect_set("match.license").alias("licenses"),
        )
    )
    return join_summary(select_keyed_text(docs), matches, DOCUMENT_KEY, "left").select(
        "doc_id",
        "best.license",
        (-F.col("best.negated_dice")).alias("dice"),
        F.sort_array(F.coalesce("licenses", F.array())).alias("licenses"),
    )


def _tokenize_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    template_array = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    rows = create_single_row_df(
        docs.sparkSession, F.explode(template_array).alias("template")
    )
    return rows.withColumn(
        "words", _tokenize(_normalise_text(F.col("template")[1]))
    ).select(
        F.col("template")[0].alias("license"),
        F.size("words").alias("template_words"),
        _bigrams(F.col("words")).alias("template_bigrams"),
    )


def _build_template_index(templates_df: DataFrame, min_overlap: float) -> DataFrame:
    """Index templates by size bucket: about a dozen rows each, regardless of corpus size."""
    size = F.size("template_bigrams")
    buckets = F.sequence(
        _size_bucket(F.floor(size * min_overlap)),
        _size_bucket(F.ceil(size / min_overlap)),
    )
    return templates_df.withColumn("size_class", F.explode(F.when(size > 0, buckets)))


def _max_passage_words(min_overlap: float) -> Column:
    return F.ceil(F.col("template_words") / min_overlap)


def _filter_candidate_texts(
    texts: DataFrame, templates_df: DataFrame, min_overlap: float
) -> DataFrame:
    """Find the texts that contain at least ``min_overlap`` of some template's bigrams.

    Returns each text's key, ``shared`` bigrams and maximum passage length, ``most_words``.
    """
    inverted_index = templates_df.select(
        F.xxhash64("template_bigrams").alias("template"),
        (F.size("template_bigrams") * min_overlap).alias("needed"),
        _max_passage_words(min_overlap).alias("most_words"),
        F.explode("template_bigrams").alias("bigram"),
    )
    return (
        texts.withColumn("words", _tokenize(_normalise_text(F.col("text"))))
        .select(*DOCUMENT_KEY, F.explode(_bigrams(F.col("words"))).alias("bigram"))
        .join(F.broadcast(inverted_index), "bigram")
        .groupBy(*DOCUMENT_KEY, "template", "needed", "most_words")
        .agg(F.collect_set("bigram").alias("shared"))
        .filter(F.size("shared") >= F.round("needed", 6))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"),
            F.max("most_words").alias("most_words"),
        )
    )


def _split_clauses(texts: DataFrame) -> DataFrame:
    """Split texts into non-empty clauses, where ``most_words`` limits the spans each one starts.

    A clause that starts no shared bigram starts no span, as the span would match better without it.
    """
    paragraphs = F.split(_normalise_text(F.col("text")), _PARAGRAPH_END)

    def split_line(line: Column, paragraph_idx: Column, line_idx: Column) -> Column:
        return F.transform(
            F.split(line, _CLAUSE_END),
            lambda clause: F.struct(
                paragraph_idx.alias("paragraph"),
                line_idx.alias("line"),
                _tokenize(clause).alias("words"),
            ),
        )

    def split_paragraph(text: Column, paragraph_idx: Column) -> Column:
        lines = F.split(text, "\n")
        return F.flatten(
            F.transform(
                lines, lambda line, line_idx: split_line(line, paragraph_idx, line_idx)
            )
        )

    def annotate_clause(clause: Column, position: Column) -> Column:
        boundary_bigram = F.xxhash64(
            F.element_at(clause.words, -1), F.get("clauses", position + 1).words[0]
        )
        bigrams = F.array_append(_bigrams(clause.words), boundary_bigram)
        max_words = F.when(F.arrays_overlap(bigrams, "shared"), F.col("most_words"))
        return clause.withField("place", position).withField("most_words", max_words)

    clauses = F.flatten(F.transform(paragraphs, split_paragraph))
    return (
        texts.withColumn(
            "clauses", F.filter(clauses, lambda clause: F.size(clause.words) > 0)
        )
        .select(*DOCUMENT_KEY, F.inline(F.transform("clauses", annotate_clause)))
        .distinct()
    )


def _build_passages(clauses: DataFrame, max_words: int) -> DataFrame:
    """Return the ``words`` of each text, paragraph, line and span of consecutive clauses.

    ``first`` and ``last`` are the positions of the passage's first and last clause.
    """
    grouping_sets = [
        [*DOCUMENT_KEY, *cols] for cols in (["paragraph", "line"], ["paragraph"], [])
    ]
    rollups = clauses.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.flatten(F.sort_array(F.collect_list(F.struct("place", "words"))).words).alias(
            "words"
        ),
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    n_words = F.size("words")
    lookahead_window = doc_window.orderBy("end").rangeBetween(0, max_words)
    max_end = F.col("end") - n_words + F.col("most_words")
    spans = (
        clauses.withColumn("end", F.sum(n_words).over(doc_window.orderBy("place")))
        .withColumn("ahead", F.collect_list("words").over(lookahead_window))
        .withColumn("ends", F.collect_list("end").over(lookahead_window))
        .filter(F.isnotnull("most_words"))
        .select("*", F.posexplode(F.filter("ends", lambda end: end <= max_end)))
        .selectExpr(
            *DOCUMENT_KEY,
            "place AS first",
            "place + pos AS last",
            "flatten(slice(ahead, 1, pos + 1)) AS words",
        )
    )
    return spans.union(rollups.select(*spans.columns))


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for pattern, replacement in _NORMALISATION_RULES.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_OR_VERSION), 0)


def _bigrams(words: Column) -> Column:
    left_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(
        F.transform(left_words, lambda word, i: F.xxhash64(word, words[i + 1]))
    )


def _size_bucket(size: Column) -> Column:
    # A non-nullable join key stops Spark from adding a null filter that recomputes the bigrams.
    return F.coalesce((F.log1p(size) * _BUCKETS_PER_LOG_UNIT).cast("int"), F.lit(0))
