import re
from collections import Counter
from random import Random

import pytest

from dropmart.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    label_documents,
    text_statistics,
)
from tests.comparing import executed_plan
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    generate_text,
    split,
    with_clashing_columns,
)
from tests.rows import collect_sorted


def reference_statistics(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    random = Random(4)
    fragments = [
        "a",
        "b",
        "ab",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    rows = [
        (n, "".join(random.choices(fragments, k=n))) for n in range(200)
    ] + edge_case_rows()
    stats_df = text_statistics(with_clashing_columns(documents(spark, rows)))
    expected = sort_nulls_first((row[0], *reference_statistics(row[1])) for row in rows)
    assert collect_sorted(stats_df, *stats_df.columns[:6]) == expected
    assert not re.search("Python|Pandas|InArrow", executed_plan(stats_df))


def test_label_model_recovers_accuracies_without_ground_truth():
    random = Random(3)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]

    def simulate_votes(true_label):
        votes = (
            true_label if random.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if random.random() < 0.3 else vote for vote in votes)

    true_labels = random.choices([GOOD, BAD], [7, 3], k=40_000)
    model = fit_label_model(Counter(map(simulate_votes, true_labels)), len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.probability([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5


def test_tolerates_one_failed_rule_but_rejects_low_quality_documents(spark):
    random = Random(5)
    rows = [(n, generate_text(random, 200)) for n in range(100)]
    rows += [(100, generate_text(random, 200) + "\nReply" * 6)]
    rows += [
        (n, generate_text(random, 200).replace(" ", "$$$ ")) for n in range(200, 210)
    ]
    rows += [
        (n, generate_text(random, 200).replace(" ", "!! ").upper())
        for n in range(210, 220)
    ]
    rows += [(220, generate_text(random, 49)), (221, "again " * 60)]
    predictions_df, model = label_documents(documents(spark, rows + edge_case_rows()))

    rejected_ids = [
        doc_id
        for (doc_id,) in collect_sorted(predictions_df.where("NOT kept"), "doc_id")
    ]
    assert rejected_ids == [None, *range(200, 222), 900, 901, 902, 903]
    single_failure_row = predictions_df.where("doc_id = 100").first()
    assert BAD in single_failure_row.votes and single_failure_row.kept
    assert single_failure_row.quality == pytest.approx(
        model.probability(single_failure_row.votes)
    )


def test_empty_input_returns_no_predictions(spark):
    assert label_documents(documents(spark, [])).verdicts.isEmpty()
