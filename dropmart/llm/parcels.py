"""Shuffle large numbers of small records of 64-bit values.

One Spark row per record would take several times the runtime and disk space, so each task packs
its records for a shard into a single compressed block. Callbacks receive records as a ``uint64``
array of shape ``(n_columns, n_records)``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.llm.arrays import run_bounds

PACKED_BLOCK_SCHEMA = "shard long, width long, data binary"

_RECORDS_PER_CHUNK = 250_000


def pack_records(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed block per shard. Small or sorted values compress well.

    A block has a header with the byte width of each column, followed by the byte planes. A byte
    plane holds one byte position of one column for all records.
    """
    if (shards[1:] < shards[:-1]).any():
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        shards, columns = shards[order], (column[order] for column in columns)
    column_planes = [_significant_byte_planes(column) for column in columns]
    header = bytes(map(len, column_planes))
    planes = np.stack([plane for column in column_planes for plane in column])
    bounds = run_bounds(shards)
    compress = zstandard.ZstdCompressor(1).compress
    data = [
        header + compress(planes[:, start:end].ravel())
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "shard": shards[bounds[:-1]].astype(np.int64),
            "width": np.full(len(data), len(header)),
            "data": pa.array(data, pa.binary()),
        }
    )


def unpack_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the records of each block in the order they were packed."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for width, block in zip(batch["width"].to_pylist(), batch["data"]):
            data = block.as_buffer()
            positions = [
                (column, byte)
                for column in range(width)
                for byte in range(data[column])
            ]
            planes = np.frombuffer(decompress(data[width:]), np.uint8).reshape(
                len(positions), -1
            )
            values = np.zeros((width, planes.shape[1], 8), np.uint8)
            for (column, byte), plane in zip(positions, planes):
                values[column, :, byte] = plane
            yield values.view(np.uint64)[..., 0]


def map_packed_blocks(
    blocks: DataFrame,
    function: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = PACKED_BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``function`` to the records of each block, without a shuffle."""
    return blocks.mapInArrow(
        lambda batches: map(function, unpack_records(batches)), schema
    )


def map_shards(
    held: DataFrame,
    streamed: DataFrame | None,
    function: Callable[[np.ndarray, Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
    schema: str = PACKED_BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``function`` per shard, with ``held`` fully in memory and ``streamed`` in chunks.

    Shards with no ``held`` records are skipped.
    """
    blocks = held.withColumn("streamed", F.lit(False))
    if streamed is not None:
        blocks = blocks.union(streamed.withColumn("streamed", F.lit(True)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["shard"].to_pylist(),
                batch["streamed"].to_pylist(),
                unpack_records([batch]),
            )
        )
        for _, shard_rows in groupby(rows, itemgetter(0)):
            sides = groupby(shard_rows, itemgetter(1))
            is_streamed, first_side = next(sides)
            if not is_streamed:
                records = np.hstack([row[2] for row in first_side])
                yield from function(
                    records,
                    _iter_record_chunks(row[2] for _, side in sides for row in side),
                )

    return (
        blocks.repartition("shard")
        .sortWithinPartitions("shard", "streamed")
        .mapInArrow(process_partition, schema)
    )


def _significant_byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view of the column's byte planes, omitting all-zero high-order planes."""
    values = np.ascontiguousarray(column).view(np.uint64)
    n_bytes = (int(values.max(initial=1)).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, 8).T[:n_bytes]


def _iter_record_chunks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_records = [], 0
    for records in blocks:
        buffer.append(records)
        n_records += records.shape[1]
        if n_records >= _RECORDS_PER_CHUNK:
            yield np.hstack(buffer)
            buffer, n_records = [], 0
    if buffer:
        yield np.hstack(buffer)
