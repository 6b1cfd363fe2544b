"""Quality filtering by weak supervision: rules vote, and a label model weighs their votes.

Each rule looks at one statistic of a text and votes good, votes bad or abstains. Nobody says how
far a rule can be trusted. Expectation-maximisation estimates from the agreement among the votes
how each rule behaves on good and on bad texts (Dawid and Skene, 1979), and a text is kept by its
posterior probability of being good, not by passing every rule.

Only built-in functions touch the texts. The estimation reads the counts of the vote patterns, of
which there are at most 3 to the power of the number of rules.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.documents import WORD_PATTERN, repartition_small_input, split_words
from dropmart.sources.folders import materialize

BAD, ABSTAIN, GOOD = VOTES = -1, 0, 1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

# Imaginary texts on which a rule voted rightly, abstained and voted wrongly. They say that rules
# beat chance, which decides the estimates for a small corpus and fades for a large one.
_PRIOR_RIGHT = 4.0
_PRIOR_ABSTAIN = 1.0
_PRIOR_WRONG = 1.0


class LabelingRule(NamedTuple):
    """Two SQL conditions on :func:`text_statistics`. If neither holds, the rule abstains."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "letters", "n_letters >= 0.9 * word_chars", "n_letters < 0.8 * word_chars"
    ),
    LabelingRule(
        "capitals", "n_capitals <= 0.15 * n_letters", "n_capitals > 0.4 * n_letters"
    ),
    LabelingRule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    LabelingRule(
        "plain_words", "n_odd_words <= 0.1 * n_words", "n_odd_words > 0.25 * n_words"
    ),
    LabelingRule(
        "sentence_length",
        "n_words BETWEEN 5 * n_sentences AND 40 * n_sentences",
        "n_words NOT BETWEEN 2 * n_sentences AND 100 * n_sentences + 50",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words <= 0.15 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts and, per rule, how likely each vote is on a good and a bad text."""

    good_share: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> list[float]:
        """For each rule, the probability that it is right when it does not abstain."""
        good, bad = self.good_share, 1 - self.good_share
        return [
            (good * on_good[GOOD] + bad * on_bad[BAD])
            / (1 - good * on_good[ABSTAIN] - bad * on_bad[ABSTAIN])
            for on_good, on_bad in zip(self.if_good, self.if_bad)
        ]

    def probability(self, votes: Sequence[int]) -> float:
        """The posterior probability that a text with these votes is good."""
        ratios = (rule[vote] for rule, vote in zip(self._ratios(), votes))
        return 1 / (1 + math.prod(ratios, start=1 / self.good_share - 1))

    def probability_column(self, votes: Column) -> Column:
        """:meth:`probability` for a column of vote arrays."""
        ratios = (
            F.lit([rule[vote] for vote in VOTES])[votes[place] - BAD]
            for place, rule in enumerate(self._ratios())
        )
        return 1 / (1 + math.prod(ratios, start=F.lit(1 / self.good_share - 1)))

    def _ratios(self) -> list[dict[int, float]]:
        return [
            {vote: on_bad[vote] / on_good[vote] for vote in VOTES}
            for on_good, on_bad in zip(self.if_good, self.if_bad)
        ]


class LabelingResult(NamedTuple):
    """The verdicts on all texts, and the model that gave them."""

    verdicts: DataFrame
    model: LabelModel


def label_documents(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> LabelingResult:
    """Fit the label model on all rows and give each row a verdict.

    To :func:`text_statistics` this adds ``base_failed`` (too short to judge, or mostly repeats),
    ``votes``, ``quality`` (the posterior) and ``kept``. A null or empty text has no words and so
    fails. Rules abstain on texts that are too short. Every input row counts and is returned, also
    if it is repeated or has a null id. A posterior equal to ``min_probability`` is kept. Long texts
    count whole, other columns are ignored, and an empty table gives no rows.
    """
    statistics = materialize(text_statistics(docs))
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    votes = F.array(
        *(F.when(too_short, ABSTAIN).otherwise(rule.vote()) for rule in rules)
    )
    voted = statistics.withColumns(
        {"base_failed": too_short | repetitive, "votes": votes}
    )
    patterns = voted.filter(~too_short).groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): n for votes, n in sorted(patterns)}, len(rules)
    )
    verdicts = voted.withColumn("quality", model.probability_column(F.col("votes")))
    kept = ~F.col("base_failed") & (F.col("quality") >= min_probability)
    return LabelingResult(verdicts.withColumn("kept", kept), model)


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Estimate the model from how often each pattern of votes occurs.

    The first guess is all-must-pass filtering, which also settles which class is the good one.
    """
    good = {votes: float(BAD not in votes) for votes in patterns}
    for _ in range(_MAX_ITERATIONS):
        good_texts = {votes: count * good[votes] for votes, count in patterns.items()}
        bad_texts = {
            votes: count - good_texts[votes] for votes, count in patterns.items()
        }
        model = LabelModel(
            (sum(good_texts.values()) + 1) / (sum(patterns.values()) + 2),
            [
                _estimate_vote_probabilities(good_texts, rule, GOOD)
                for rule in range(n_rules)
            ],
            [
                _estimate_vote_probabilities(bad_texts, rule, BAD)
                for rule in range(n_rules)
            ],
        )
        before, good = good, {votes: model.probability(votes) for votes in patterns}
        if all(abs(good[votes] - before[votes]) < _TOLERANCE for votes in patterns):
            break
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over each whole text, all 0 for a null or empty one.

    ``n_dup_lines`` counts lines that have a word and equal an earlier line. ``n_repeat_words``
    counts the words inside any three-word window that occurs more than once. ``n_odd_words`` counts
    words that end in two or more marks, or consist of one.
    """
    parts = repartition_small_input(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ).withColumns(
        {
            "words": split_words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    parts = parts.withColumns(
        {
            "windows": _sorted_windows(F.col("words")),
            "chars": F.length(F.concat_ws("", "words")),
        }
    )

    def matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("chars"),
        "n_symbols": matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_letters": F.col("chars") - matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_sentences": matches(r"[.!?](?!\S)"),
        "n_odd_words": matches(r"\p{Punct}(?<![^\p{Punct}\s].)(?!\S)"),
    }
    return parts.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _estimate_vote_probabilities(
    texts: Mapping[tuple[int, ...], float], rule: int, right: int
) -> dict[int, float]:
    tally = {right: _PRIOR_RIGHT, ABSTAIN: _PRIOR_ABSTAIN, -right: _PRIOR_WRONG}
    for votes, count in texts.items():
        tally[votes[rule]] += count
    return {vote: count / sum(tally.values()) for vote, count in tally.items()}


def _sorted_windows(words: Column) -> Column:
    """Each three-word window's 64-bit hash and position, sorted so that equal windows touch."""
    openers = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(
        F.transform(
            openers,
            lambda word, at: F.struct(
                F.xxhash64(word, words[at + 1], words[at + 2]).alias("hash"),
                at.alias("at"),
            ),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        return (window.hash == F.get(windows, place - 1).hash) | (
            window.hash == F.get(windows, place + 1).hash
        )

    repeated = F.filter(windows, has_twin)
    covered = F.transform(
        repeated, lambda window: F.array(window.at, window.at + 1, window.at + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))
