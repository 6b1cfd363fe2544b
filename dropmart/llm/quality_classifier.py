"""Filter out documents with high perplexity under a language model trained on trusted text."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm.documents import (
    WORD_PATTERN,
    is_small,
    select_keyed_text,
    repartition_small_input,
    exclude_documents,
)
from dropmart.llm.kneser_ney import log_probabilities, train
from dropmart.operators.joins import join_summary
from dropmart.operators.quantiles import exact_quantiles
from dropmart.sources.folders import Scratch


@dataclass(frozen=True)
class PerplexityFilterConfig:
    """Settings for model training and the per-language perplexity thresholds.

    A language's threshold is the ``trusted_kept`` percentile of its trusted texts' perplexities,
    raised in log space by ``margin`` times the range between their ``lower`` and ``upper``
    percentiles. It depends only on trusted texts, so low-quality input cannot skew it.

    Attributes:
        min_trusted: Minimum number of trusted texts needed to estimate a language's perplexity
            spread. With fewer, the threshold is at least Tukey's fence with multiplier ``reach``
            over all of the language's texts, excluding outliers far above the median. This
            fallback assumes that low-quality texts are a minority.
    """

    order: int = 3
    lower: int = 25
    upper: int = 75
    reach: float = 3.0
    trusted_kept: int = 99
    margin: float = 2.0
    min_trusted: int = 20


def classify_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: PerplexityFilterConfig = PerplexityFilterConfig(),
) -> DataFrame:
    """Return the perplexity and a ``kept`` flag for each input row.

    ``trusted_ids`` holds the ``doc_id`` of known good documents in ``docs``. Texts are hashed into
    two folds, and each fold is scored by a model trained on all trusted texts of the other, so
    neither a trusted text nor its duplicates are scored by a model trained on it. Duplicates count
    once in both the models and the percentiles.

    A null language is treated as a separate language. Null, empty or blank texts have null
    perplexity and are rejected. The threshold is inclusive. If there are no trusted texts, every
    text with at least one word is kept. Long texts are not truncated, duplicate rows each get a
    result, other columns are ignored, and empty input returns no rows.

    The output columns are ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold``,
    ``kept`` and ``text_hash``.
    """
    texts = select_keyed_text(docs, "lang").withColumn(
        "fold", F.pmod("text_hash", F.lit(2))
    )
    # Processing folds sequentially halves the models' disk usage but doubles the training jobs.
    fold_groups = [[0, 1]] if is_small(texts) else [[0], [1]]
    fold_scores = (
        _score_folds(texts, folds, trusted_ids, settings.order) for folds in fold_groups
    )
    even_scores, odd_scores = chain.from_iterable(fold_scores)
    scores = even_scores.union(odd_scores).withColumn(
        "perplexity", F.expr("if(n_tokens > 1, exp(-log_probability / n_tokens), NULL)")
    )
    return join_summary(
        scores,
        _compute_language_thresholds(scores, trusted_ids, settings),
        ["lang"],
        "left",
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias(
            "kept"
        ),
        "text_hash",
    )


def drop_low_quality_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: PerplexityFilterConfig = PerplexityFilterConfig(),
) -> DataFrame:
    """Return the rows that :func:`classify_documents` keeps, with all their columns."""
    return exclude_documents(
        docs, classify_documents(docs, trusted_ids, settings).filter("NOT kept")
    )


def _score_folds(
    texts: DataFrame, folds: list[int], trusted_ids: DataFrame, order: int
) -> list[DataFrame]:
    """Score each fold with a model of the other fold's trusted texts, then delete the models."""
    training_texts = (
        texts.withColumn("fold", 1 - F.col("fold"))
        .filter(F.col("fold").isin(folds) & F.col("text").rlike(WORD_PATTERN))
        .join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
        .select("text", "fold")
        .distinct()
    )
    with Scratch(texts.sparkSession) as scratch:
        model = train(training_texts, order, scratch)
        fold_dfs = (texts.filter(F.col("fold") == fold) for fold in folds)
        return [
            log_probabilities(repartition_small_input(fold_df), model)
            for fold_df in fold_dfs
        ]


def _compute_language_thresholds(
    scores: DataFrame, trusted_ids: DataFrame, settings: PerplexityFilterConfig
) -> DataFrame:
    """Compute the perplexity ``threshold`` for each language.

    Percentile steps scan their input twice and depend on one another, so each is materialized.
    Otherwise its plan would recompute all earlier steps, as would every query on the results.
    """

    def distinct_text_scores(df: DataFrame) -> DataFrame:
        texts = df.select("lang", "text_hash", "perplexity").dropna(
            subset=["perplexity"]
        )
        return scratch.store(texts.distinct())

    def compute_percentiles(texts: DataFrame, **percentiles: int) -> DataFrame:
        return scratch.store(
            exact_quantiles(texts, ["lang"], "perplexity", percentiles)
        )

    spread_bounds = {"low": settings.lower, "high": settings.upper}
    spread = F.col("high") / F.col("low")
    with Scratch(scores.sparkSession) as scratch:
        trusted_scores = distinct_text_scores(
            scores.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
        )
        trusted_stats = compute_percentiles(
            trusted_scores, **spread_bounds, top=settings.trusted_kept
        )
        limits = trusted_stats.select(
            "lang", (F.col("top") * F.pow(spread, settings.margin)).alias("limit")
        )

        well_sampled_langs = trusted_stats.filter(
            F.col("value_count") >= settings.min_trusted
        ).select("lang")
        fallback_scores = distinct_text_scores(
            join_summary(scores, well_sampled_langs, ["lang"], "left_anti")
        )
        if not fallback_scores.isEmpty():
            # In log space, outliers are over twice as far above the median as p5 is below it.
            inliers = join_summary(
                fallback_scores,
                compute_percentiles(fallback_scores, best=5, median=50),
                ["lang"],
            ).filter("perplexity <= median * pow(median / best, 2)")
            fences = compute_percentiles(
                scratch.store(inliers), **spread_bounds
            ).select("lang", F.col("high") * F.pow(spread, settings.reach))
            limits = limits.union(fences)
        return scratch.result(
            limits.groupBy("lang").agg(F.max("limit").alias("threshold"))
        )
