import gzip
import json
import zlib
from collections import Counter
from pathlib import Path

import pytest

from spokelake.llm import tasks, warc
from tests.llm.corpus import generate_text
from tests.support import to_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string, first string"


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [
    record(0, b""),
    record(1, record(9, b"inner")),
    record(2, generate_text(2, 200_000).encode()),
]


def run_normalisation(spark, tmp_path, **files):
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = [(str(tmp_path / name),) for name in files] * 2 + [(None,)]
    report_df = warc.normalise_archives(
        spark.createDataFrame(paths, "path string"), f"{tmp_path}/out"
    )
    return report_df, {Path(row.source).name: row for row in report_df.collect()}


def members(archive_uri):
    path = Path(archive_uri.removeprefix("file:"))
    index_entries = map(json.loads, Path(f"{path}.idx").read_text().splitlines())
    data = path.read_bytes()
    return [
        zlib.decompress(data[entry["offset"] :][: entry["size"]], 31)
        for entry in index_entries
    ]


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    split_gzip = gzip.compress(warc_bytes[:77]) + gzip.compress(warc_bytes[77:])
    report_df, rows = run_normalisation(
        spark,
        tmp_path,
        whole=gzip.compress(warc_bytes),
        split=split_gzip,
        plain=warc_bytes,
    )
    assert [(members(row.archive), row.error) for row in rows.values()] == [
        (RECORDS, None)
    ] * 3
    records_df = warc.read_archives(report_df, split_bytes=2**16)
    blocks = [raw_record.split(b"\r\n\r\n", 1)[1][:-4] for raw_record in RECORDS]
    assert Counter(row.payload for row in records_df.collect()) == Counter(blocks * 3)


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # Synthetic archives, deliberately corrupted.
    truncated = gzip.compress(b"".join(RECORDS))[:-9000]
    trailing_junk = RECORDS[0] + b"junk\r\n"
    _, rows = run_normalisation(
        spark, tmp_path, cut=truncated, junk=trailing_junk, empty=b""
    )
    assert (
        members(rows["cut"].archive) == RECORDS[:2]
        and "after 2 records" in rows["cut"].error
    )
    assert members(rows["junk"].archive) == RECORDS[:1] and rows["junk"].error
    assert (rows["empty"].records, rows["empty"].error) == (0, None)


@pytest.mark.parametrize("has_rows", [True, False])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, salted, tmp_path, has_rows
):
    large_html = "é" * 50
    small_html = "é" * 49 + "x"
    long_html = generate_text(1, 300_000) + "\r\n\r\nWARC/1.1\r\n"
    pages = [
        (3, large_html),
        (3, large_html),
        (None, large_html),
        *((n, large_html) for n in range(10, 60)),
    ]
    pages += [
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, ""),
        (8, long_html),
        (-(2**63), "x"),
    ]
    rows = [
        (n, None if n == 6 else "http://a.example/\r\nX: y", html, "", "")
        for n, html in pages
    ]
    archives_df = warc.write_archives(
        spark.createDataFrame(rows * has_rows, PAGE_SCHEMA), str(tmp_path / "streams")
    )
    records_df = warc.read_archives(
        warc.normalise_archives(archives_df, str(tmp_path / "members"))
    )

    def get_expected_row(page_id, html):
        payload = (html or "").encode()
        if html == large_html and page_id != 3:
            return page_id, "revisit", 3, len(payload), b""
        return page_id, "response", None, len(payload), payload

    actual = to_sorted_tuples(
        records_df.select(
            "page_id", "record_type", "refers_to", "stated_bytes", "payload"
        )
    )
    assert Counter(actual) == Counter(
        get_expected_row(*page) for page in pages * has_rows
    )


def test_missing_archive_is_reported_and_yields_no_records(spark, tmp_path):
    paths_df = spark.createDataFrame(
        [(f"{tmp_path}/missing.warc.gz",), (None,)], "path string"
    )
    report_df = warc.normalise_archives(paths_df, str(tmp_path / "members"))
    (row,) = report_df.collect()
    assert row.archive is None and "no such file" in row.error
    assert warc.read_archives(report_df).count() == 0


@pytest.mark.parametrize("scheme", ["viewfs", "unheard"])
def test_unsupported_scheme_does_not_fall_back_to_local_filesystem(tmp_path, scheme):
    with pytest.raises((OSError, ValueError)) as exc_info:
        tasks.open_file(f"{scheme}:{tmp_path}/archive.warc.gz")
    assert not isinstance(exc_info.value, FileNotFoundError)
