"""NumPy views of Arrow batches for vectorized tokenization and word hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits Python worker memory: intermediate arrays take about 30 times the size of the text.
BLOCK_BYTES = 4 << 20

# For operations that do not benefit from large batches.
SMALL_BLOCK_BYTES = 1 << 20

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts(NamedTuple):
    """Word offsets for a batch of texts. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    most_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches between rows, to about ``min(BLOCK_BYTES, most_bytes)`` bytes of text each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(sizes + 1)
        num_slices = -(-offsets[-1] // min(BLOCK_BYTES, most_bytes))
        bounds = np.unique(
            np.searchsorted(offsets, np.linspace(0, offsets[-1], num_slices + 1))
        )
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def tokenize(texts: pa.Array, *, lower: bool = False) -> TokenizedTexts:
    """Find the UTF-8 byte offsets of whitespace-delimited words, optionally lowercasing ASCII."""
    data, text_offsets = from_binary(texts.fill_null(""), np.uint8)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_windows(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = ends - offsets
        value = windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(value + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_windows(words.starts, words.ends)
    long_words = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long_words]
    ends = words.ends[long_words]
    bounds = sizes_to_offsets((ends - starts - 1) // 8)
    word_idx = segment_ids(bounds)
    hashes[long_words] += segment_sums(
        hash_windows(
            starts[word_idx] + 8 * (segment_positions(bounds) + 1), ends[word_idx]
        ),
        bounds,
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def extend(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of an appended item."""
    return mix64(sequences * GOLDEN_RATIO_64 + items)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive elements that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment into one Arrow binary value, without copying."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into a flat array and its row bounds."""
    packed = column.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert each segment of 64-bit values to an ``array<bigint>``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.view(np.int64))
