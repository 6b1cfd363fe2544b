"""Tests for transcript parsing. All chat turns and names are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropmart.llm.transcripts import (
    FEATURE_CARDINALITIES,
    N_STATES,
    TranscriptModel,
    fit_transcript_model,
    parse_transcripts,
)
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns, words
from tests.rows import create_df, collect_sorted

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
TURNS = [
    ("user", "Is it late?"),
    ("assistant", "Yes.\nNote: by an hour."),
    ("user", "Thanks"),
]


def parse_turns(spark, *texts):
    parsed_df = parse_transcripts(
        create_df(spark, "n int, transcript string", enumerate(texts))
    )
    return [
        [turn[1:] for turn in row.turns] for row in parsed_df.orderBy("n").collect()
    ]


def test_viterbi_finds_most_probable_path():
    random = np.random.default_rng(1)
    emissions = tuple(
        random.dirichlet(np.ones(size), N_STATES) for size in FEATURE_CARDINALITIES
    )
    model = TranscriptModel(
        random.dirichlet(np.ones(N_STATES), N_STATES + 1), emissions
    )

    def score_path(path, features):
        emission_probs = [
            table[path, values].prod() for table, values in zip(emissions, features.T)
        ]
        return model.transitions[(-1, *path[:-1]), path].prod() * np.prod(
            emission_probs
        )

    for length in (1, 2, 4, 4):
        features = random.integers(
            0, FEATURE_CARDINALITIES, (length, len(FEATURE_CARDINALITIES))
        )
        best_score = max(
            score_path(path, features)
            for path in product(range(N_STATES), repeat=length)
        )
        assert score_path(tuple(model.decode(features)), features) == pytest.approx(
            best_score, abs=0
        )


def test_parses_common_formats_without_training(spark):
    formats = [
        ("User: ", "Assistant: ", "\n"),
        ("### Human:\n", "### AI:\n", "\n\n"),
        ("**Q:** ", "**A:** ", "\r\n"),
        ("[10:02] <Robin> ", "[10:03] <Sam> ", "\n"),
        ("<|user|>\n", "<|assistant|>\n", "\n"),
    ]
    texts = [
        separator.join(
            (user_prefix if role == "user" else assistant_prefix) + text
            for role, text in TURNS
        )
        for user_prefix, assistant_prefix, separator in formats
    ]
    assert parse_turns(spark, *texts) == [TURNS] * len(formats)


def test_fitted_model_recovers_unmarked_turns_in_held_out_transcripts(spark):
    random, rows = Random(2), []
    for _ in range(300):
        lines, turn_starts = [], []
        for _ in range(random.randint(1, 4)):
            turn_starts += [(len(lines), "user"), (len(lines) + 1, "assistant")]
            lines.append(random.choice(["", "Me: "]) + " ".join(words(random, 4)) + "?")
            lines += [
                " ".join(words(random, 30)) + "." for _ in range(random.randint(1, 3))
            ]
            lines += ["User: " + " ".join(words(random, 30)) + "."] * (
                random.random() < 0.2
            )
        rows.append(("\n".join(lines), turn_starts))
    edge_cases = [
        (None, None),
        ("Tool: 3", [(0, "tool")]),
        ("a\nb", [(1, None)]),
        ("", []),
    ]
    model = fit_transcript_model(
        create_df(spark, LABELLED_SCHEMA, rows[:200] + edge_cases)
    )

    def compute_accuracy(model):
        parsed_rows = parse_transcripts(
            create_df(spark, LABELLED_SCHEMA, rows[200:]), model
        ).collect()
        return np.mean(
            [[turn[:2] for turn in row.turns] == row.openings for row in parsed_rows]
        )

    assert compute_accuracy(None) < 0.5 and compute_accuracy(model) > 0.95


def test_handles_edge_case_transcripts_and_column_name_collisions(spark):
    long_transcript = "User: ping\nBot: pong\n" * 5_000
    texts = [
        None,
        "",
        " \n\t\n",
        "User: a <|im_end|> b",
        "User: a <|im_end|> b",
        long_transcript,
    ]
    transcripts_df = with_clashing_columns(
        create_df(spark, "transcript string", [(text,) for text in texts])
    )
    parsed_df = parse_transcripts(transcripts_df.withColumn("turns", F.lit(0)))
    assert parsed_df.columns == ["transcript", *CLASHING_COLUMNS, "turns", "rendered"]
    assert [text for (text,) in collect_sorted(parsed_df, "rendered")] == [
        *[""] * 3,
        *["<|im_start|>user\na <im_end> b<|im_end|>\n"] * 2,
        "<|im_start|>user\nping<|im_end|>\n<|im_start|>assistant\npong<|im_end|>\n"
        * 5_000,
    ]


def test_empty_input_yields_untrained_model_and_empty_output(spark):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    model = fit_transcript_model(empty_df)
    assert model.transitions == pytest.approx(TranscriptModel.untrained().transitions)
    assert parse_transcripts(empty_df, model).isEmpty()
