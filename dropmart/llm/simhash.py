"""64-bit SimHash fingerprints (Charikar, 2002) of word windows, using only Spark built-ins.

Bit b of a fingerprint is set if it is set in a majority of the window's word hashes. The 64
counters are packed into a few 64-bit *lanes*, so a few additions update them all. Lanes are summed
once per block of ``stride`` words, with four bits per counter. A window consists of consecutive
blocks, whose counters are widened to bytes and summed in generated code.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.session import session_settings

_LANES = range(4)
_EACH_NIBBLE = 0x1111111111111111
_EACH_BYTE = 0x0101010101010101

# Block counters must stay below 16, and a window's generated code small enough for JVM compilation.
_MAX_STRIDE, _MAX_BLOCKS = 8, 6

# Lanes use the sign bit as a data bit, so ANSI overflow checks must be disabled.
_WRAPPING_ARITHMETIC = {"spark.sql.ansi.enabled": "false"}

_HAMMING_BLOCKS, _BLOCK_BITS = 4, 16


class WindowShape(NamedTuple):
    """Windows of ``blocks * stride`` words that start at every ``stride``-th word."""

    stride: int
    blocks: int


def choose_window_shape(n_words: Column) -> Column:
    """Return the largest :class:`WindowShape` that fits a window in any span of ``n_words`` words.

    Its windows cover about three quarters of the span, up to a maximum of 48 words.
    """
    stride = F.lit(1)
    for candidate in (2**power for power in range(1, _MAX_STRIDE.bit_length())):
        stride = F.when(n_words >= 4 * candidate - 1, candidate).otherwise(stride)
    blocks = F.least(((n_words + 1) / stride).cast("int") - 1, F.lit(_MAX_BLOCKS))
    return F.struct(stride.alias("stride"), blocks.alias("blocks"))


def window_fingerprints(texts: DataFrame, shapes: Sequence[WindowShape]) -> DataFrame:
    """Return one row per window of each shape over the array column ``hashes``.

    The added columns are ``stride``, ``blocks``, ``window_start`` and ``fingerprint``.
    """
    strides = sorted({shape.stride for shape in shapes})
    shapes_sql = ", ".join(
        f"named_struct('stride', {s}, 'blocks', {b})" for s, b in shapes
    )
    lane_columns = (
        F.coalesce(
            *(F.when(F.col("stride") == s, F.col(f"lane_{lane}_{s}")) for s in strides)
        )
        for lane in _LANES
    )
    with session_settings(texts.sparkSession, _WRAPPING_ARITHMETIC):
        summed = texts
        for prev_stride, stride in zip([None, *strides], strides):
            summed = summed.selectExpr(
                "*", *(_block_sums(lane, stride, prev_stride) for lane in _LANES)
            )
        windows = (
            summed.selectExpr("*", f"inline(array({shapes_sql}))")
            .withColumns(
                {f"lane_{lane}": column for lane, column in enumerate(lane_columns)}
            )
            .selectExpr(
                "*", f"explode({_window_starts('size(lane_0)', 'blocks', 1)}) AS first"
            )
        )
        return _with_fingerprint(
            windows, max(shape.blocks for shape in shapes)
        ).selectExpr(
            *texts.columns,
            "stride",
            "blocks",
            "first * stride AS window_start",
            "fingerprint",
        )


def block_keys() -> Column:
    """Build join keys for a :func:`window_fingerprints` row: its shape plus each Hamming block."""
    shape_id = (F.col("stride") * (_MAX_BLOCKS + 1) + F.col("blocks")).cast("bigint")
    return F.array(
        *(
            F.shiftleft(shape_id * _HAMMING_BLOCKS + block, _BLOCK_BITS)
            + F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
                2**_BLOCK_BITS - 1
            )
            for block in range(_HAMMING_BLOCKS)
        )
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return XOR masks that expand one side's join keys to match all fingerprints in ``radius``.

    Two fingerprints within that Hamming distance differ by at most ``radius // 4`` bits in some
    block (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """
    return [
        reduce(operator.or_, (1 << bit for bit in bits), 0)
        for n_flips in range(radius // _HAMMING_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]


def _block_sums(lane: int, stride: int, prev_stride: int | None) -> str:
    """Build SQL that sums one lane per block, from word hashes or the ``prev_stride`` sums."""
    source, count = (
        (f"lane_{lane}_{prev_stride}", stride // prev_stride)
        if prev_stride
        else ("hashes", stride)
    )
    terms = [
        f"{source}[at + {offset}]" if offset else f"{source}[at]"
        for offset in range(count)
    ]
    if not prev_stride:
        terms = [f"(shiftright({term}, {lane}) & {_EACH_NIBBLE}L)" for term in terms]
    starts = _window_starts(f"size({source})", count, count)
    return f"transform({starts}, at -> {' + '.join(terms)}) AS lane_{lane}_{stride}"


def _with_fingerprint(windows: DataFrame, max_blocks: int) -> DataFrame:
    """Add ``fingerprint``. Counters are biased so that bit 6 is set exactly on a majority."""
    block_offsets = range(max_blocks)
    block_exprs = (
        f"coalesce(lane_{lane}[at_{n}], 0L) AS block_{n}_{lane}"
        for n in block_offsets
        for lane in _LANES
    )
    majority_exprs = []
    for bit in range(8):
        nibble, lane = divmod(bit, len(_LANES))
        byte_counters = (
            f"(block_{n}_{lane} >> {4 * nibble} & {15 * _EACH_BYTE}L)"
            for n in block_offsets
        )
        majority_exprs.append(
            f"((bias + {' + '.join(byte_counters)}) >> 6 & {_EACH_BYTE}L) << {bit}"
        )
    return (
        windows.selectExpr(
            "*",
            *(f"if({n} < blocks, first + {n}, -1) AS at_{n}" for n in block_offsets),
        )
        .selectExpr(
            "*", f"(63 - (blocks * stride >> 1)) * {_EACH_BYTE}L AS bias", *block_exprs
        )
        .withColumn(
            "fingerprint", F.expr(" | ".join(f"({bits})" for bits in majority_exprs))
        )
    )


def _window_starts(size: str, width: int | str, step: int) -> str:
    """Build SQL for the start indices, ``step`` apart, of full windows of ``width`` elements."""
    return f"if({size} >= {width}, sequence(0, {size} - {width}, {step}), array())"
