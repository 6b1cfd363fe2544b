from random import Random

import pytest

from dropmart.llm.chunking import chunk_documents
from dropmart.llm.substring_dedup import MIN_WORDS, RADIUS, deduplicate_passages
from dropmart.session import session_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    split,
    with_clashing_columns,
    words,
)
from tests.rows import collect_sorted


def corpus_with_duplicates():
    random = Random(8)

    def pad_passage(passage, separator=" "):
        prefix, suffix = (words(random, random.choice([0, 3, 40])) for _ in range(2))
        return " ".join([*prefix, separator.join(passage), *suffix])

    texts = []
    for length in [20, 49, 50, 50, 51, 55, 60, 200] * 5:
        passage = words(random, length)
        texts += [
            pad_passage(passage),
            pad_passage(passage),
            pad_passage(passage, " \n"),
        ]
    repeated_passage = words(random, 70)
    duplicate_doc = words(random, 90)
    texts += [
        pad_passage([*repeated_passage, *words(random, 30), *repeated_passage]),
        *[" ".join(duplicate_doc)] * 3,
    ]
    random.shuffle(texts)
    formatted_text = "Head  line\n" + " ".join(duplicate_doc) + "\nTail\tline"
    return [*enumerate(texts), (800, formatted_text), *edge_case_rows()]


def reference_substring_dedup(rows):
    """Remove every word covered by a previously seen sliding window of MIN_WORDS words."""
    seen, retained_tokens = set(), {}
    for document in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        tokens, repeated_positions = split(document[1]), set()
        for start in range(len(tokens) - MIN_WORDS + 1):
            window = tuple(tokens[start : start + MIN_WORDS])
            if window in seen:
                repeated_positions.update(range(start, start + MIN_WORDS))
            seen.add(window)
        retained_tokens[document] = [
            word for pos, word in enumerate(tokens) if pos not in repeated_positions
        ]
    return [
        (
            row[0],
            retained_tokens[row[:2]],
            len(split(row[1])) - len(retained_tokens[row[:2]]),
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def cleaned(spark):
    return deduplicate_passages(
        with_clashing_columns(documents(spark, corpus_with_duplicates()))
    ).collect()


def test_removed_words_match_sliding_window_reference(cleaned):
    actual = [(row.doc_id, split(row.text), row.removed_words) for row in cleaned]
    expected = reference_substring_dedup(corpus_with_duplicates())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(row.removed_words > 0 for row in cleaned) > 60


def test_preserves_text_and_whitespace_outside_removed_spans(cleaned):
    input_rows = {row[:2] for row in corpus_with_duplicates()}
    assert all(
        (row.doc_id, row.text) in input_rows for row in cleaned if not row.removed
    )
    (row,) = (row for row in cleaned if row.doc_id == 800)
    assert (row.text, row.removed) == ("Head  line\nTail\tline", [(2, 92)])


def test_span_join_avoids_sort_when_broadcast_is_disabled(spark):
    text = " ".join(words(Random(1), 80))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = deduplicate_passages(documents(spark, [(1, text), (2, text)]))
        assert "Sort" not in deduped_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted(deduped_df, "doc_id", "text") == [(1, text), (2, "")]


def test_earlier_partial_match_does_not_mask_duplicate_passage(spark):
    random, texts = Random(4), []
    for length, quote_length in [(49, 45), (51, 45), (55, 45), (60, 49), (70, 64)] * 12:
        passage = words(random, length)
        for excerpt in (passage[3 : 3 + quote_length], passage, passage):
            prefix, suffix = (words(random, random.choice([0, 20])) for _ in range(2))
            texts.append(" ".join([*prefix, *excerpt, *suffix]))
    rows = sorted([*enumerate(texts), *enumerate(texts[:30])])
    deduped_rows = collect_sorted(
        deduplicate_passages(documents(spark, rows)).drop("removed")
    )
    actual = [
        (doc_id, split(text), removed_words)
        for doc_id, text, removed_words in deduped_rows
    ]
    assert actual == reference_substring_dedup(rows)


def test_insertion_changes_only_adjacent_chunks(spark):
    tokens = words(Random(2), 2_000)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join([*tokens[:700], "inserted", *tokens[700:]])),
    ]
    chunks_df = chunk_documents(documents(spark, rows), RADIUS)
    (_, digests, starts, ends), (_, edited_digests, _, _) = collect_sorted(
        chunks_df.drop("text_hash")
    )
    assert [*starts, 2_000] == [0, *ends]
    assert min(end - start for start, end in zip(starts, ends[:-1])) > RADIUS
    assert len(digests) > 200 and 0 < len(set(digests) - set(edited_digests)) <= 4


def test_deduplicates_runs_of_repeated_short_phrases(spark):
    random, texts = Random(3), []
    for phrase in ["a", "spam", "buy now", "one two three", "north east south west"]:
        for length in (72, 72, 600, 36):
            repeated_tokens = (phrase.split() * length)[:length]
            texts.append(
                " ".join([*words(random, 20), *repeated_tokens, *words(random, 20)])
            )
    rows = list(enumerate([*texts, "echo " * 90, "echo " * 80]))
    deduped_rows = collect_sorted(
        deduplicate_passages(documents(spark, rows)).drop("removed")
    )
    actual = [
        (doc_id, split(text), removed_words)
        for doc_id, text, removed_words in deduped_rows
    ]
    assert actual == reference_substring_dedup(rows)


def test_consecutive_identical_chunks_are_merged_within_document_boundaries(spark):
    rows = [
        (1, "echo " * 100_000),
        (2, "same"),
        (3, "same"),
        (4, "same"),
        (5, "same"),
        (6, None),
    ]
    chunks_df = chunk_documents(documents(spark, rows * 8), RADIUS)
    (_, starts, ends), *other_rows = collect_sorted(
        chunks_df.select("doc_id", "starts", "ends").distinct()
    )
    assert [*starts, 100_000] == [0, *ends] and len(starts) < 8
    assert other_rows == [*((n, [0], [1]) for n in range(2, 6)), (6, [], [])]
