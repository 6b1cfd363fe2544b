"""Test the vectorised text operations against pure Python reference implementations."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dropmart.llm.arrays import tokenize, split_batches, word_hashes
from dropmart.llm.chunking import GEAR_TABLE, compute_gear_hashes
from tests.llm.corpus import generate_text, split

TEXTS = st.lists(st.none() | st.text("aaabBé😀\x00\x1c  \n\t", max_size=80), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = tokenize(pa.array(["sliced off", *texts], pa.string())[1:], lower=True)
    expected = [split(text, lower=True) for text in texts]
    assert list(np.diff(tokenized.bounds)) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), word_hashes(tokenized)))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_gear_hash_matches_bytewise_rolling_hash(texts):
    expected = []
    for text in texts:
        rolling_hash = 0
        for word in split(text):
            for byte in word.encode():
                rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
            expected.append(rolling_hash)
    assert list(compute_gear_hashes(tokenize(pa.array(texts, pa.string())))) == expected


def test_split_batches_emits_each_text_once_and_intact():
    texts = [
        generate_text(Random(size), size)
        for size in (0, 5, 3_000, 1, 200, 200, 200, 200)
    ] + [None]
    blocks = list(split_batches([pa.record_batch({"text": texts})]))
    assert len(blocks) > 1
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
