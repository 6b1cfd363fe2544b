"""Parse raw chat transcripts into turns and render them in a canonical format.

Transcripts mark speakers by role, by name or not at all, and a line inside a turn may look like a
marker. A hidden Markov model (HMM) resolves the ambiguity. Its hidden states encode a line's role
and whether the line starts a turn; its observations are the marker type and the line's layout.
Spark extracts the features and aggregates the training counts, and Viterbi decoding gives the turns.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.documents import WORD_PATTERN

# Aliases that transcripts use for each role.
ROLE_NAMES = {
    "system": ("system", "sys", "instructions", "context"),
    "user": ("user", "human", "customer", "me", "q", "question", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
}
ROLES = tuple(ROLE_NAMES)

# State 2r starts a turn of role r, and state 2r + 1 continues it.
N_STATES = 2 * len(ROLES)

# A marker is "Name:", "[Name]", "<Name>", "<|Name|>", "**Name:**" or a bare bullet, optionally
# preceded by a timestamp or a Markdown heading prefix. Group 1 captures the name.
_NAME = r"\p{L}[\p{L}\d_]{0,19}(?: [\p{Lu}\d]\p{L}{0,19})?"
_MARKER = (
    r"^[ \t]*(?:[\[(]\d\d?:\d\d(?::\d\d)?[\])] *)?(?:#{1,4} *)?"
    rf"(?:(?:\[|<\|?|\*\*)?({_NAME})(?:\]:?|\|?>|:\*\*|\*\*:|:(?!\S))|(?:>>?|[-–—])(?!\S)) ?"
)
_NO_MARKER, _BULLET, _FIRST_NAME, _SECOND_NAME, _LABEL = range(
    len(ROLES), len(ROLES) + 5
)

# Cardinality of each feature: marker type, preceding blank line, length bucket and last character.
FEATURE_CARDINALITIES = (_LABEL + 1, 2, 6, 4)

# Strength of the prior, as a pseudo-count of labelled lines per state.
_PRIOR_LINES = 20

_CONTROL_TOKEN = r"<\|(im_start|im_end)\|>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters. The last row of ``transitions`` is the initial state distribution."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    @classmethod
    def untrained(cls) -> "TranscriptModel":
        """Return the prior: user and assistant alternate, and a marker usually starts its role's turn."""
        next_role = np.array([[1, 45, 4], [1, 4, 45], [1, 45, 4], [10, 36, 4]], float)
        transitions = np.zeros((N_STATES + 1, N_STATES))
        transitions[:, ::2] = next_role[np.arange(N_STATES + 1) // 2]
        transitions[np.arange(N_STATES), np.arange(N_STATES) | 1] = 50
        markers, gaps, lengths, endings = (
            np.ones((N_STATES, size)) for size in FEATURE_CARDINALITIES
        )
        markers[::2, _NO_MARKER:] = [
            [4, 2, 1, 1, 1],
            [4, 10, 24, 2, 1],
            [4, 10, 2, 24, 1],
        ]
        markers[::2, :_NO_MARKER] = 0.1 + 60 * np.eye(len(ROLES))
        markers[1::2] = [0.2, 0.2, 0.2, 95, 3, 0.2, 1, 2]
        gaps[1::2, 0] = 4
        emissions = tuple(map(_normalise_rows, (markers, gaps, lengths, endings)))
        return cls(_normalise_rows(transitions), emissions)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely state sequence (Viterbi path), given one feature row per line."""
        with np.errstate(divide="ignore"):
            log_transitions = np.log(self.transitions)
        log_emissions = sum(
            np.log(table.T[values]) for table, values in zip(self.emissions, features.T)
        )
        states = np.zeros(len(features), np.int32)
        if not len(states):
            return states
        backpointers = np.zeros((len(states), N_STATES), np.int8)
        best_scores = log_transitions[-1] + log_emissions[0]
        for i in range(1, len(states)):
            path_scores = best_scores[:, None] + log_transitions[:-1]
            backpointers[i], best_scores = (
                path_scores.argmax(0),
                path_scores.max(0) + log_emissions[i],
            )
        states[-1] = best_scores.argmax()
        for i in range(len(states) - 1, 0, -1):
            states[i - 1] = backpointers[i, states[i]]
        return states


def fit_transcript_model(labelled_df: DataFrame) -> TranscriptModel:
    """Fit the HMM by adding transition and emission counts from labelled transcripts to the prior.

    ``labelled_df`` has the columns ``transcript`` and ``openings``, an ordered array of each turn's
    first ``line`` (zero-based) and ``role``. Lines with unknown roles are ignored.
    """
    roles = F.lit(list(ROLES))

    def get_state(line: Column) -> Column:
        started_turns = F.filter("openings", lambda turn: turn.line <= line.number)
        turn = F.try_element_at(started_turns, F.lit(-1))
        role_index = F.nullif(F.array_position(roles, turn.role), F.lit(0)) - 1
        return 2 * role_index + (turn.line < line.number).cast("int")

    lines_df = (
        _with_features(labelled_df.select("transcript", "openings")).withColumn(
            "states", F.transform("spoken", get_state)
        )
        # With an inner explode, Spark adds a filter that re-parses the transcript for each line.
        .select("states", F.posexplode_outer("features").alias("place", "values"))
    )
    previous_state = F.expr(f"if(place = 0, {N_STATES}, get(states, place - 1))")
    counts = (
        lines_df.groupBy(previous_state, F.expr("states[place]"), "values")
        .count()
        .dropna()
        .collect()
    )

    prior = TranscriptModel.untrained()
    transitions = prior.transitions * _PRIOR_LINES
    emissions = [table * _PRIOR_LINES for table in prior.emissions]
    for previous, current, values, count in sorted(counts):
        transitions[previous, current] += count
        for table, value in zip(emissions, values):
            table[current, value] += count
    transitions[prior.transitions == 0] = 0
    return TranscriptModel(
        _normalise_rows(transitions), tuple(map(_normalise_rows, emissions))
    )


def parse_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Add ``turns`` (structs of first ``line``, ``role`` and ``text``) and ``rendered`` (ChatML).

    Each row's ``transcript`` is parsed independently, so duplicates are kept and there is no
    shuffle. Turn text is stripped of its marker and surrounding blank lines. A null, empty or blank
    transcript has no turns and renders as an empty string. Ties between paths are broken in favour
    of lower state indices. Existing ``turns`` and ``rendered`` columns are overwritten, and all
    others are preserved. Long transcripts are not truncated, and empty input returns no rows.
    """
    df = _with_features(transcripts_df.select("transcript", F.struct("*").alias("row")))
    df = df.withColumn(
        "states",
        _make_viterbi_decoder(model or TranscriptModel.untrained())("features"),
    )
    turn_starts = F.filter(
        F.zip_with(
            "spoken", "states", lambda line, state: line.withField("state", state)
        ),
        lambda line: line.state % 2 == 0,
    )

    def build_turn(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("openings", index + 1).number, F.size("lines"))
        lines = F.transform(
            F.sequence(start.number, end - 1), lambda i: F.col("lines")[i]
        )
        text = F.regexp_replace(F.concat_ws("\n", lines), _MARKER, "")
        return F.struct(
            start.number.alias("line"),
            F.lit(list(ROLES))[F.shiftright(start.state, 1)].alias("role"),
            F.btrim(text, F.lit(" \t\n")).alias("text"),
        )

    df = df.withColumn("openings", turn_starts).withColumn(
        "turns", F.transform("openings", build_turn)
    )
    row = F.col("row").withField("turns", F.col("turns"))
    row = row.withField("rendered", render_turns("turns"))
    return df.select(row.alias("row")).select("row.*")


def render_turns(turns: str | Column) -> Column:
    """Render an array of ``role``/``text`` structs as ChatML, sanitising control tokens in the text."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            F.coalesce(turn.text, F.lit("")), _CONTROL_TOKEN, "<$1>"
        )
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn.role, text)

    return F.concat_ws("", F.transform(turns, render_turn))


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``lines`` (all lines), ``spoken`` (non-blank lines) and ``features`` (per non-blank line)."""

    def parse_line(line: Column, line_number: Column) -> Column:
        name = F.when(line.rlike(_MARKER), F.lower(F.regexp_extract(line, _MARKER, 1)))
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(line_number.alias("number"), name.alias("name")),
        )

    def extract_features(line: Column, index: Column) -> Column:
        marker = F.when(line["name"].isNull(), _NO_MARKER).when(
            line["name"] == "", _BULLET
        )
        for role_index, aliases in enumerate(ROLE_NAMES.values()):
            marker = marker.when(line["name"].isin(*aliases), role_index)
        text = F.rtrim(F.col("lines")[line.number])
        last_char = F.right(text, F.lit(1))
        return F.array(
            marker.when(line["name"] == F.get(line.speakers, 0), _FIRST_NAME)
            .when(line["name"] == F.get(line.speakers, 1), _SECOND_NAME)
            .otherwise(_LABEL),
            F.when(line.number > F.get("spoken", index - 1).number + 1, 1).otherwise(0),
            F.width_bucket(F.log2(F.length(text)), F.lit(4), F.lit(8), 4).cast("int"),
            F.when(last_char == "?", 0)
            .when(last_char.isin(".", "!"), 1)
            .when(last_char == ":", 2)
            .otherwise(3),
        )

    # A personal name does not identify a role, but the first speaker is usually the user. A third
    # name, or any name when the user is marked by role, is more likely a label such as "Note:".
    names = F.col("spoken.name")
    reserved_names = [
        "",
        *(name for aliases in ROLE_NAMES.values() for name in aliases),
    ]
    has_user_alias = F.exists(
        names, lambda name: name.isin(*ROLE_NAMES["user"])
    ).eqNullSafe(True)
    personal_names = F.when(
        ~has_user_alias, F.filter(names, lambda name: ~name.isin(reserved_names))
    )
    speakers = F.array_repeat(
        F.slice(F.array_distinct(personal_names), 1, 2), F.size("spoken")
    )
    lines_with_speakers = F.zip_with(
        "spoken", speakers, lambda line, pair: line.withField("speakers", pair)
    )
    return (
        df.withColumn(
            "lines", F.split(F.coalesce("transcript", F.lit("")), r"\r\n?|\n")
        )
        .withColumn("spoken", F.array_compact(F.transform("lines", parse_line)))
        .withColumn("features", F.transform(lines_with_speakers, extract_features))
    )


def _make_viterbi_decoder(model: TranscriptModel) -> Callable[[str], Column]:
    @F.pandas_udf("array<int>")
    def viterbi(features: pd.Series) -> pd.Series:
        return features.map(
            lambda values: model.decode(values.reshape(-1, len(FEATURE_CARDINALITIES)))
        )

    return lambda features: viterbi(F.flatten(features))


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)
