"""Token sequences and n-gram hashing for language models."""

from typing import NamedTuple

import numpy as np

from dropmart.llm.arrays import extend

# Sentinel hashes: the end-of-text token, the start token that precedes each text, and the empty
# context of a unigram.
END = np.uint64(1)
START = np.uint64(2)
NO_CONTEXT = np.uint64(3)


class NGrams(NamedTuple):
    """Hashes of the n-gram ending at each token and of its context, the preceding n - 1 tokens."""

    keys: np.ndarray
    contexts: np.ndarray


def append_end_tokens(
    words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``END`` to each text and return the tokens with the updated text offsets."""
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def ngrams_by_order(tokens: np.ndarray, bounds: np.ndarray, order: int) -> list[NGrams]:
    """Hash the n-grams of orders 1 to ``order``, left-padding each text with start tokens."""
    contexts = np.full(len(tokens), NO_CONTEXT)
    grams = [NGrams(extend(contexts, tokens), contexts)]
    padding = contexts[:1]
    for _ in range(1, order):
        padding = extend(padding, START)
        contexts = np.roll(grams[-1].keys, 1)
        contexts[bounds[:-1]] = padding
        grams.append(NGrams(extend(contexts, tokens), contexts))
    return grams
