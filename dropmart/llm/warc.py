"""Read and write web pages as dictionary-compressed WARC archives.

Records are compressed individually to allow random access. To still exploit redundancy across
pages, a Zstandard dictionary is trained on a sample of records and embedded in every archive.
Tasks only build the archive bytes. Spark writes the files, so any file system it supports works,
and a failed or retried task leaves no partial or duplicate file.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dropmart.llm.arrays import BLOCK_BYTES, split_batches
from dropmart.llm.documents import repartition_small_input
from dropmart.llm.warc_format import (
    EMPTY_FRAME,
    WarcRecord,
    build_dictionary_frame,
    serialize_message,
    read_records,
    serialize_record,
    parse_message,
)
from dropmart.operators.joins import join_summary
from dropmart.sources.folders import Scratch, rename_suffixes

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SUFFIX = ".warc.zst"

# Large records gain little from a dictionary. Excluding them caps the sample size in bytes.
_MAX_SAMPLED_BYTES = 32 << 10
_MIN_SAMPLES = 16

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing archives.

    Attributes:
        min_revisit_bytes: Minimum payload size to deduplicate. The smallest ``page_id`` keeps it.
        sample_records: Maximum number of records, each up to 32 KiB, used to train the dictionary.
        archive_bytes: Size at which to roll over to a new archive. Each task buffers one in memory.
    """

    min_revisit_bytes: int = 100
    sample_records: int = 2_000
    dictionary_bytes: int = 112_640
    level: int = 6
    archive_bytes: int = 32 << 20


def write_archives(
    pages_df: DataFrame,
    folder: str,
    settings: ArchiveConfig = ArchiveConfig(),
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. A page whose payload is already stored
    under a smaller id becomes a revisit record. Pages with a null id are always response records
    and are never referenced. Duplicate rows produce duplicate records. A null URL is written as
    ``about:blank``, and invalid URI characters are percent-encoded. Long pages are not truncated,
    other columns are ignored, and empty input produces no archive. ``date`` is the capture time and
    defaults to now.
    """
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    with Scratch(pages_df.sparkSession) as scratch:
        metadata_df = scratch.store(payloads_df.drop("payload"))
        dictionary = _train_dictionary(payloads_df, metadata_df, settings, timestamp)
        revisits_df = scratch.store(
            _find_revisits(metadata_df, settings.min_revisit_bytes)
        )
        archives_df = (
            repartition_small_input(payloads_df)
            .join(revisits_df, ["page_id", "digest"], "left")
            .mapInArrow(
                partial(
                    _build_archives,
                    dictionary=dictionary,
                    settings=settings,
                    date=timestamp,
                ),
                "archive binary",
            )
        )
        # The text writer passes bytes through unchanged but requires a line separator, so use an
        # empty skippable frame, which readers ignore.
        writer = archives_df.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(folder, "none", EMPTY_FRAME.decode())
    rename_suffixes(pages_df.sparkSession, folder, ".txt", _SUFFIX)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder``, returning one row per response or revisit record.

    ``payload`` is null for revisits. ``declared_bytes`` and ``declared_digest`` come from the
    headers and describe the full payload. ``archive``, ``offset`` and ``length`` locate the frame.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    return files_df.select("path", "content").mapInArrow(
        _rows, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    candidates_df = metadata_df.where(
        (F.col("size") >= min_bytes) & F.isnotnull("page_id")
    )
    originals_df = candidates_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original")
    )
    duplicates_df = join_summary(candidates_df, originals_df, ["digest"]).where(
        "page_id > original.page_id"
    )
    return duplicates_df.select("page_id", "digest", "original").distinct()


def _train_dictionary(
    payloads_df: DataFrame, metadata_df: DataFrame, settings: ArchiveConfig, date: str
) -> bytes:
    """Train a dictionary on a hash-based sample of small records, padded with empty ones if needed."""
    page_hash = F.xxhash64("page_id", "url")
    is_small = F.col("size") + F.zeroifnull(F.octet_length("url")) <= _MAX_SAMPLED_BYTES
    hashes_df = (
        metadata_df.where(is_small).select(page_hash.alias("rank")).orderBy("rank")
    )
    max_hash = hashes_df.limit(settings.sample_records).agg(F.max("rank")).first()[0]
    sample_df = payloads_df.where((page_hash <= F.lit(max_hash)) & is_small).orderBy(
        page_hash, "digest"
    )
    pages = [row.asDict() for row in sample_df.take(settings.sample_records)]
    padding_ids = range(len(pages), _MIN_SAMPLES)
    pages += [
        {"page_id": n, "url": None, "payload": b"", "digest": "", "size": 0}
        for n in padding_ids
    ]
    records = [_build_page_record(page, date) for page in pages]
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=256, d=8, level=settings.level
    ).as_bytes()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _build_page_record(page: dict, date: str) -> bytes:
    original = page.get("original")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original.values(), page["digest"], date),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    body = b"" if original else page["payload"]
    return serialize_record(
        fields, serialize_message("HTTP/1.1 200 OK", http_headers, body)
    )


def _build_warcinfo_record(first_frame: bytes, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(first_frame),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        fields, b"software: dropmart\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_archives(
    batches: Iterator[pa.RecordBatch],
    dictionary: bytes,
    settings: ArchiveConfig,
    date: str,
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    frames = (compress(_build_page_record(page, date)) for page in pages)
    for chunk in _batch_by_size(
        ((frame, len(frame)) for frame in frames), settings.archive_bytes
    ):
        header_frames = [
            build_dictionary_frame(dictionary),
            compress(_build_warcinfo_record(chunk[0], date)),
        ]
        yield pa.record_batch({"archive": [b"".join(header_frames + chunk)]})


def _rows(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sized_rows = (
        (_record_to_row(record, path.as_py()), len(record.block))
        for batch in files
        for path, content in zip(*batch.columns)
        for record in read_records(memoryview(content.as_buffer()))
        if record.fields["WARC-Type"] in ("response", "revisit")
    )
    for chunk in _batch_by_size(sized_rows, BLOCK_BYTES):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord, archive_path: str) -> dict:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    fields, (http_headers, body) = record.fields, parse_message(record.block)
    return {
        "page_id": parse_int(fields.get("WARC-Page-ID")),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": parse_int(fields.get("WARC-Refers-To-Page-ID")),
        "declared_bytes": parse_int(http_headers.get("Content-Length")),
        "declared_digest": fields.get("WARC-Payload-Digest", "").removeprefix(
            "sha256:"
        ),
        "payload": body if fields["WARC-Type"] == "response" else None,
        "archive": archive_path,
        "offset": record.offset,
        "length": record.length,
    }


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
