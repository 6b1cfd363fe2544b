"""Exact corpus-wide counts for every n-gram of every document.

One row per token would make the shuffles many times larger than the corpus, so documents are
stored as *blocks* of a few megabytes. Counts are pre-aggregated per block and partitioned by key
into *shards*. Each shard sums the counts and returns the totals to each block in its original key
order. A key is shuffled once per block regardless of frequency, so common words do not cause skew.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from dropmart.llm.arrays import (
    tokenize,
    from_binary,
    split_batches,
    sizes_to_offsets,
    run_bounds,
    segment_sums,
    to_binary,
    word_hashes,
)
from dropmart.session import get_shuffle_partitions
from dropmart.sources.folders import Scratch

_WORDS_PER_SHARD = 1_000_000

# Most counts are small, so each is stored in one byte. This sentinel refers to an overflow list.
_LARGE_COUNT = 255


class DocumentBlock(NamedTuple):
    """A batch of documents with their word hashes and per-document word bounds."""

    documents: pa.RecordBatch
    words: np.ndarray
    bounds: np.ndarray


# Returns a block's distinct 64-bit keys in ascending order, along with their partial counts.
KeyCounter = Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]]


def attach_corpus_counts(
    docs: DataFrame, counters: list[KeyCounter], scratch: Scratch
) -> DataFrame:
    """Group documents into blocks and attach corpus-wide counts for each counter's keys.

    ASCII letters are lowercased. All document columns except ``text`` are preserved. Tasks read
    the result with :func:`iter_counted_blocks`; it is valid until ``scratch`` is closed.
    """
    blocks_df = scratch.store(
        _encode_blocks(docs).withColumn("block", F.monotonically_increasing_id())
    )
    total_words = blocks_df.agg(F.sum("block_words")).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), total_words // _WORDS_PER_SHARD
    )
    count_dfs = [
        scratch.store(_aggregate_key_counts(blocks_df, counter, num_shards)).withColumn(
            "tally", F.lit(counter_id)
        )
        for counter_id, counter in enumerate(counters)
    ]
    combined_df = blocks_df.unionByName(
        reduce(DataFrame.unionByName, count_dfs), allowMissingColumns=True
    )
    return combined_df.repartition("block").sortWithinPartitions(
        "block", F.asc_nulls_last("tally"), "shard"
    )


def iter_counted_blocks(
    batches: Iterator[pa.RecordBatch], num_counters: int
) -> Iterator[tuple[DocumentBlock, list[np.ndarray]]]:
    """Yield each block in a partition with one array of counts per counter, in key order."""
    buffers = [[] for _ in range(num_counters)]
    for batch in batches:
        counter_ids = batch["tally"].fill_null(-1).to_numpy()
        runs = run_bounds(counter_ids, batch["block"].to_numpy())
        for start, end in zip(runs, runs[1:]):
            if counter_ids[start] >= 0:
                buffers[counter_ids[start]].append(_unpack_counts(batch[start:end]))
            else:
                counts = [
                    np.concatenate([np.zeros(0, np.int64), *parts]) for parts in buffers
                ]
                yield _decode_block(batch, start), counts
                buffers = [[] for _ in range(num_counters)]


def _encode_blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode each block as one row: non-text columns, vocabulary and word indices."""
    document_schema = StructType(docs.drop("text").schema.fields[:]).add(
        "n_words", "long"
    )
    schema = StructType([StructField("documents", ArrayType(document_schema))])
    schema.add("block_words", "long").add("vocabulary", "binary").add(
        "numbers", "binary"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize(batch["text"], lower=True)
            encoded = pa.array(word_hashes(words)).dictionary_encode()
            byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
            documents = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.bounds))
            )
            yield pa.record_batch(
                {
                    "documents": pa.ListArray.from_arrays(
                        [0, len(documents)], documents.to_struct_array()
                    ),
                    "block_words": [len(encoded)],
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "numbers": [zstandard.compress(byte_planes.tobytes(), 1)],
                }
            )

    return docs.mapInArrow(encode_batches, schema)


def _decode_block(batch: pa.RecordBatch, row: int) -> DocumentBlock:
    documents = pa.RecordBatch.from_struct_array(batch["documents"][row].values)
    vocabulary = np.frombuffer(batch["vocabulary"][row].as_py(), np.uint64)
    byte_planes = np.frombuffer(
        zstandard.decompress(batch["numbers"][row].as_py()), np.uint8
    )
    indices = np.stack(byte_planes.reshape(4, -1), axis=1).view(np.int32).ravel()
    return DocumentBlock(
        documents,
        vocabulary[indices],
        sizes_to_offsets(documents["n_words"].to_numpy()),
    )


def _aggregate_key_counts(
    blocks_df: DataFrame, counter: KeyCounter, num_shards: int
) -> DataFrame:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                keys, counts = counter(_decode_block(batch, row))
                shard_ids = (keys >> np.uint64(32)) * np.uint64(
                    num_shards
                ) >> np.uint64(32)
                bounds = run_bounds(shard_ids)
                yield pa.record_batch(
                    {
                        "block": np.full(len(bounds) - 1, block_id),
                        "shard": shard_ids[bounds[:-1]].view(np.int64),
                        "keys": to_binary(keys, bounds),
                        "counts": to_binary(counts.astype(np.uint32), bounds),
                    }
                )

    def sum_partial_counts(partial_counts: pa.Table) -> pa.Table:
        keys, bounds = from_binary(partial_counts["keys"], np.uint64)
        counts = from_binary(partial_counts["counts"], np.uint32)[0].astype(np.int64)
        sort_order = np.argsort(keys)
        runs = run_bounds(keys[sort_order])
        counts[sort_order] = np.repeat(
            segment_sums(counts[sort_order], runs), np.diff(runs)
        )
        is_large = counts >= _LARGE_COUNT
        large_bounds = sizes_to_offsets(segment_sums(is_large, bounds))
        return (
            partial_counts.select(["block", "shard"])
            .append_column(
                "small",
                to_binary(np.minimum(counts, _LARGE_COUNT).astype(np.uint8), bounds),
            )
            .append_column("large", to_binary(counts[is_large], large_bounds))
        )

    return (
        blocks_df.mapInArrow(
            emit_partial_counts, "block long, shard long, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            sum_partial_counts, "block long, shard long, small binary, large binary"
        )
    )


def _unpack_counts(batch: pa.RecordBatch) -> np.ndarray:
    counts = from_binary(batch["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary(batch["large"], np.int64)[0]
    return counts
