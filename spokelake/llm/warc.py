"""Write WARC 1.1 archives, normalise their compression, and read them through an index.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalisation decompresses it once, writes each record as a separate gzip member, and stores the
member offsets in a sidecar index, which allows parallel random access to the records.
"""

from __future__ import annotations

import gzip
import io
import itertools
import json
import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.functions.columns import sum_or_zero
from spokelake.llm import tasks
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
CHUNK_BYTES = 2**20
MAX_HEADER_BYTES = 64 * 2**20

_GZIP_WBITS = 31
_REPORT_COLUMNS = (
    "source string, archive string, records bigint, bytes bigint, error string"
)
_INDEX_COLUMNS = (
    "archive string, offset bigint, size bigint, type string, id string, uri string"
)
_RECORD_COLUMNS = """
    archive string, offset bigint, record_type string, url string, page_id bigint,
    refers_to bigint, stated_digest string, stated_bytes bigint, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one record per page and one gzip stream per partition; return each file's ``path``.

    The payload is ``html`` encoded as UTF-8, or empty if that is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` becomes a
    response record, and the others become revisit records with no payload. Rows tied for the
    smallest id are all responses, and null ids sort last. A null url is written as an empty string.
    Empty input produces no files.
    """
    output_dir = storage.qualify_path(pages.sparkSession, output_dir)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit(""))).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    )
    joined = LookupTable.of(digest_stats.filter("copies > 1").drop("copies")).join(
        payloads, "digest"
    )
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))

    def write_partition(batches: Batches) -> Batches:
        small_batches = tasks.split_batches_by_bytes(batches, "payload")
        records = (
            _record(date, **page)
            for batch in small_batches
            for page in batch.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        path = f"{output_dir}/part-{TaskContext.get().partitionId():07d}.warc.gz"
        compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
        with tasks.new_file(path) as file:
            for record in itertools.chain([first_record], records):
                file.write(compressor.compress(record))
            file.write(compressor.flush())
        yield tasks.to_record_batch([(path,)], "path string")

    records = joined.withColumn("refers_to", refers_to).drop("first")
    return materialize(map_batches(records, write_partition, "path string"))


def _record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{digest}').urn}>"

    is_revisit = refers_to is not None
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_header}Content-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(refers_to) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def normalise_archives(
    files: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the archives listed in ``path`` with one gzip member per record, one task per file.

    A source may be a single gzip stream, multiple streams, or uncompressed. Records are copied
    byte for byte, in chunks. Each new archive gets an ``<archive>.idx`` sidecar index with one JSON
    line per record. Returns each ``source`` with its ``archive``, ``records``, ``bytes`` and
    ``error``. A corrupt archive is truncated after its last complete record, and the cause is
    reported in ``error``. A missing source has an error and no archive. Null and duplicate paths
    are skipped.
    """
    output_dir = storage.qualify_path(files.sparkSession, output_dir)
    paths = files.select("path").dropna().distinct()

    def normalise_partition(batches: Batches) -> Batches:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
            archive = f"{output_dir}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}.warc.gz"
            yield tasks.to_record_batch(
                [_normalise_archive(source, archive, compression_level)],
                _REPORT_COLUMNS,
            )

    partitioned = paths.repartitionByRange(max(1, paths.count()), "path")
    return materialize(map_batches(partitioned, normalise_partition, _REPORT_COLUMNS))


def _normalise_archive(source: str, archive: str, compression_level: int) -> tuple:
    try:
        raw = tasks.open_file(source)
    except FileNotFoundError:
        return source, None, 0, 0, "after 0 records: there is no such file"
    record_count, offset, error = 0, 0, None
    with raw, tasks.new_file(f"{archive}.idx") as index, tasks.new_file(
        archive
    ) as target:
        is_gzip = raw.read_at(2, 0) == b"\x1f\x8b"
        raw.seek(0)
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb") if is_gzip else io.BufferedReader(raw)
        )
        try:
            for fields, member in _members(stream, compression_level):
                entry = {
                    "archive": archive,
                    "offset": offset,
                    "size": len(member),
                    "type": fields.get("warc-type"),
                    "id": fields.get("warc-record-id"),
                    "uri": fields.get("warc-target-uri"),
                }
                target.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = f"after {record_count} records: {exc}"
    return source, archive, record_count, offset, error


def _members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record compressed as a gzip member."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with WARC/")
        header = line + _read_header(stream)
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        remaining = int(fields["content-length"])
        parts = [compressor.compress(header)]
        while remaining:
            if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
                raise EOFError("the archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read lines up to and including the next empty line."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in split_lines
        if colon
    }


def read_archives(archives: DataFrame, split_bytes: int = 8 * 2**20) -> DataFrame:
    """Read all records of the normalised archives listed in ``archive``, using their indexes.

    Each task reads about ``split_bytes``, regardless of archive size. ``payload`` is the content
    after the HTTP header, or the whole block if there is no such header. ``stated_digest`` and
    ``stated_bytes`` come from the headers, so for a revisit record they describe the referenced
    payload. Null and duplicate paths are skipped, and empty input produces no rows.
    """
    spark = archives.sparkSession
    archive_rows = archives.select("archive").dropna().distinct().toLocalIterator()
    index_paths = [f"{row.archive}.idx" for row in archive_rows]
    index = (
        spark.read.schema(_INDEX_COLUMNS)
        .json(index_paths)
        .select("archive", "offset", "size")
    )
    num_splits = max(
        1, math.ceil(index.agg(sum_or_zero("size")).first()[0] / split_bytes)
    )

    def read_partition(batches: Batches) -> Batches:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        chunks = itertools.groupby(
            entries, lambda entry: (entry["archive"], entry["offset"] // CHUNK_BYTES)
        )
        for (archive, _), chunk_entries in chunks:
            members = [(entry["offset"], entry["size"]) for entry in chunk_entries]
            start, end = members[0][0], sum(members[-1])
            with tasks.open_file(archive) as file:
                data = memoryview(file.read_at(end - start, start))
            records = [
                (
                    archive,
                    offset,
                    *_parse_record(
                        zlib.decompress(data[offset - start :][:size], _GZIP_WBITS)
                    ),
                )
                for offset, size in members
            ]
            yield tasks.to_record_batch(records, _RECORD_COLUMNS)

    sort_keys = ("archive", "offset")
    partitioned = index.repartitionByRange(num_splits, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(partitioned, read_partition, _RECORD_COLUMNS)


def _parse_record(record: bytes) -> tuple:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and re.fullmatch(r"-?\d{1,19}", text) else None

    stream = io.BytesIO(record)
    fields = _parse_header_fields(_read_header(stream))
    block = io.BytesIO(stream.read(int(fields["content-length"])))
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields = _parse_header_fields(_read_header(block)) if is_http else fields
    return (
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        parse_int(fields.get("page-id")),
        parse_int(fields.get("refers-to-page-id")),
        fields.get("warc-payload-digest"),
        parse_int(http_fields.get("content-length")),
        block.read(),
    )
