import struct
from datetime import datetime, timezone
from hashlib import sha256
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
import zstandard

from dropmart.llm.jobs import archive_pages
from dropmart.llm.tables import CORPUS_TABLES
from dropmart.llm.warc import ArchiveConfig, read_archives, write_archives
from dropmart.llm.warc_format import read_records
from tests.llm.corpus import sort_nulls_first, generate_text, with_clashing_columns
from tests.rows import create_df, collect_sorted


def page_rows():
    # The URLs and pages are synthetic, including one payload that mimics a WARC record.
    random = Random(3)
    html_template = f"<html><nav>{generate_text(random, 150)}</nav><p>{{}}</p></html>"
    rows = [
        (n, f"https://example.org/{n}", html_template.format(generate_text(random, 30)))
        for n in range(200)
    ]
    payloads = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\x00" * 9,
        generate_text(random, 50_000),
    ]
    header_injection_url = "https://example.org/é \r\nX: 1"
    rows += [
        (-1 - n, header_injection_url, html) for n, html in enumerate(payloads * 2)
    ]
    return [
        *rows,
        rows[0],
        (None, None, rows[1][2]),
        (300, "", rows[1][2]),
        (300, "", rows[1][2]),
    ]


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        original_id = min(
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        )
        is_revisit = (
            len(payload) >= 100 and page_id is not None and page_id > original_id
        )
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *record_fields


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = with_clashing_columns(
        create_df(spark, CORPUS_TABLES["pages"], page_rows())
    )
    capture_time = datetime(2025, 1, 10, 12, tzinfo=timezone.utc)
    write_archives(
        pages_df,
        str(archive_dir),
        ArchiveConfig(sample_records=100, archive_bytes=4_000),
        capture_time,
    )
    return archive_dir


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    columns = (
        "page_id",
        "declared_bytes",
        "declared_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records_df = read_archives(spark, str(folder))
    assert collect_sorted(records_df, *columns) == sort_nulls_first(
        expected_records(page_rows())
    )
    urls = dict(collect_sorted(records_df, "page_id", "url"))
    assert (urls[None], urls[-1]) == (
        "about:blank",
        "https://example.org/%C3%A9%20%0D%0AX:%201",
    )


def test_each_record_decompresses_independently_with_archive_dictionary(spark, folder):
    bytes_with_dict = bytes_without_dict = 0
    for row in (
        read_archives(spark, str(folder)).filter("page_id BETWEEN 0 AND 199").collect()
    ):
        data = Path(urlparse(row.archive).path).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[row.offset : row.offset + row.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        assert b"\r\nWARC-Date: 2025-01-10T12:00:00Z\r\n" in record
        bytes_with_dict += len(frame)
        bytes_without_dict += len(zstandard.compress(record, ArchiveConfig().level))
    assert 0 < bytes_with_dict < bytes_without_dict / 2


def test_revisits_reference_original_response_record(folder):
    buffers = [memoryview(path.read_bytes()) for path in folder.glob("*.warc.zst")]
    headers = [record.fields for buffer in buffers for record in read_records(buffer)]
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    revisits = [fields for fields in headers if fields["WARC-Type"] == "revisit"]
    assert len(buffers) > 8 and revisits
    for fields in revisits:
        original = headers_by_id[fields["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_truncated_archive_raises_error(folder):
    with pytest.raises(ValueError, match="middle of a record"):
        list(
            read_records(memoryview(next(folder.glob("*.warc.zst")).read_bytes()[:-20]))
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "u", "p" * 100), (3, "u", "p" * 100)]]
)
def test_job_handles_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    create_df(spark, CORPUS_TABLES["pages"], rows).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [record[:-1] for record in expected_records(rows)]
    assert collect_sorted(archive_pages(spark, str(tmp_path))) == expected
