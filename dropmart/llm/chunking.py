"""Content-defined chunking of text using a Gear rolling hash.

Each byte updates the hash as ``h = (h << 1) + GEAR_TABLE[byte]``, giving a 32-byte window. The hash
skips whitespace and is sampled at the end of each word. Cut points are local minima, including
ties, within ``radius`` words on either side. Unlike a bit mask with minimum and maximum chunk
sizes, this rule is stateless: an insertion only shifts nearby cut points. Chunks have more than
``radius`` words, and about twice that on average. The exception is a shorter phrase repeated
consecutively: its hashes tie, so each repetition becomes a chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dropmart.llm.arrays import (
    GOLDEN_RATIO_64,
    SMALL_BLOCK_BYTES,
    TokenizedTexts,
    extend,
    tokenize,
    split_batches,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    to_lists,
    word_hashes,
)
from dropmart.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    repartition_small_input,
)

# Lookup table with a pseudo-random value for each byte.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint32
)

_HASH_BITS = 32
_WHITE_SPACE = b" \t\n\v\f\r"


def chunk_documents(docs: DataFrame, radius: int) -> DataFrame:
    """Return each document's key, chunk ``digests`` and ``starts``/``ends`` word offsets.

    A digest is a 64-bit hash of the chunk's words. A text without words has no chunks. In a run of
    identical chunks, all but the first and last are merged into one entry, so a phrase repeated a
    million times produces three entries.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, most_bytes=SMALL_BLOCK_BYTES):
            words = tokenize(batch["text"])
            hashes = word_hashes(words)
            cuts = _chunk_bounds(
                _find_cut_points(words, radius), hashes, words.bounds, radius
            )
            digests = segment_sums(
                extend(hashes, segment_positions(cuts).view(np.uint64)), cuts
            )
            cuts, digests = _merge_repeated_chunks(cuts, digests, words.bounds)
            bounds = np.searchsorted(cuts, words.bounds)
            text_starts = words.bounds[segment_ids(bounds)]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "digests": to_lists(digests, bounds),
                    "starts": to_lists(cuts[:-1] - text_starts, bounds),
                    "ends": to_lists(cuts[1:] - text_starts, bounds),
                }
            )

    return repartition_small_input(select_keyed_text(docs)).mapInArrow(
        chunk_batches,
        "doc_id long, text_hash long, digests array<long>, starts array<long>, ends array<long>",
    )


def compute_gear_hashes(words: TokenizedTexts) -> np.ndarray:
    """Compute the rolling hash at the end of each word, resetting it for each text."""
    word_bytes = np.frombuffer(
        words.data.tobytes().translate(None, _WHITE_SPACE), np.uint8
    )
    hashes = np.concatenate([np.zeros(1, np.uint32), GEAR_TABLE[word_bytes]])
    # Each step doubles the window size at every position.
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    word_offsets = sizes_to_offsets(words.ends - words.starts)
    text_starts = np.repeat(word_offsets[words.bounds[:-1]], np.diff(words.bounds))
    shifts = np.minimum(word_offsets[1:] - text_starts, _HASH_BITS)
    return hashes[word_offsets[1:]] - (hashes[text_starts] << shifts).astype(np.uint32)


def _find_cut_points(words: TokenizedTexts, radius: int) -> np.ndarray:
    """Return indices of words after a local minimum. Zero padding prevents cuts near text edges."""
    positions = np.arange(len(words.starts)) + radius * (segment_ids(words.bounds) + 1)
    padded = np.zeros(len(positions) + radius * (len(words.bounds) + 1), np.uint32)
    padded[positions] = compute_gear_hashes(words)
    is_local_min = np.ones(len(padded), bool)
    for step in range(1, radius + 1):
        is_local_min[step:] &= padded[step:] <= padded[:-step]
        is_local_min[:-step] &= padded[:-step] <= padded[step:]
    return np.flatnonzero(is_local_min[positions]) + 1


def _chunk_bounds(
    cuts: np.ndarray, hashes: np.ndarray, text_bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Merge text bounds and cut points, extending tied cuts back to a phrase's first repetition.

    Ties only begin once the preceding content has left the hash window, which varies by text.
    """
    is_cut = np.zeros(len(hashes) + 1, bool)
    is_cut[cuts] = is_cut[text_bounds] = True
    for period in range(1, radius + 1):
        tied_cuts = cuts[:-1][np.diff(cuts) == period]
        is_break = np.zeros_like(is_cut)
        is_break[1:-period] = hashes[:-period] != hashes[period:]
        is_break[text_bounds] = True
        breaks = np.flatnonzero(is_break)
        runs, first_idx = np.unique(
            np.searchsorted(breaks, tied_cuts, "right"), return_index=True
        )
        for start, first_cut in zip(breaks[runs - 1], tied_cuts[first_idx]):
            is_cut[start + 1 : first_cut] = False
            is_cut[start + (first_cut - start) % period : first_cut : period] = True
    return np.flatnonzero(is_cut)


def _merge_repeated_chunks(
    cuts: np.ndarray, digests: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the interior of each run of identical chunks within a text into a single chunk."""
    is_repeat = np.zeros(len(cuts), bool)
    is_repeat[1:-1] = digests[1:] == digests[:-1]
    is_repeat[np.searchsorted(cuts, text_bounds)] = False
    keep_mask = np.ones(len(cuts), bool)
    keep_mask[1:-1] = ~(is_repeat[:-2] & is_repeat[1:-1] & is_repeat[2:])
    return cuts[keep_mask], digests[keep_mask[:-1]]
