"""Read web archives (WARC, ISO 28500) into one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm.batches import MAX_SLICE_BYTES, Batches, map_batches

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, warc_date string, profile string, refers_to string,"
    " payload_digest string, truncated boolean, status int, headers array<struct<name: string, value: string>>,"
    " payload binary"
)

# Maps each output column to the WARC header field it is read from.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}

_VERSION_LINE = re.compile(rb"WARC/[\d.]+\s*")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n?")
_READ_BYTES = 1 << 20
_ROW_BYTES = 1024
_MAX_VALUE_BYTES = 1 << 31


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header name/value pairs up to the next empty line. An indented line continues the previous value."""
    headers: list[tuple[str, str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _read_record(stream: BinaryIO) -> dict[str, object]:
    headers = {name.lower(): value for name, value in _read_headers(stream)}
    length = int(headers.get("content-length", ""))
    if not 0 <= length < _MAX_VALUE_BYTES:
        raise ValueError(f"a record cannot be {length} bytes long")
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("the record is shorter than it says")
    record: dict[str, object] = {
        column: headers.get(name) for column, name in _WARC_HEADER_BY_COLUMN.items()
    }
    record |= {
        "truncated": "warc-truncated" in headers or "warc-segment-number" in headers,
        "payload": block,
    }
    if status_match := _STATUS_LINE.match(block):
        response = io.BytesIO(block)
        response.seek(status_match.end())
        record |= {
            "status": int(status_match[1]),
            "headers": _read_headers(response),
            "payload": response.read(),
        }
    return record


def _malformed_record(error: Exception) -> dict[str, object]:
    return {"record_type": "malformed", "payload": str(error).encode()}


def _read_records(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield each record. On a parse error, yield one malformed record and skip to the next version line."""
    resyncing = False
    for line in filter(bytes.strip, iter(partial(stream.readline, _READ_BYTES), b"")):
        try:
            if not _VERSION_LINE.fullmatch(line):
                if resyncing:
                    continue
                raise ValueError("a record must start with its version")
            record, resyncing = _read_record(stream), False
        except ValueError as error:
            record, resyncing = _malformed_record(error), True
        yield record


def _read_archive(file: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield the records of a plain or gzipped archive. File system errors propagate so Spark retries the task."""
    with io.BufferedReader(file) as stream:
        try:
            yield from _read_records(
                gzip.open(stream) if stream.peek().startswith(b"\x1f\x8b") else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield _malformed_record(error)


def _extract_records(
    archives_df: DataFrame, open_archive: Callable[[Any], BinaryIO]
) -> DataFrame:
    """Open each non-null value of a single-column DataFrame with ``open_archive`` and parse its records."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Batches) -> Batches:
        files = (
            open_archive(value.as_py())
            for batch in batches
            for value in batch[0]
            if value.is_valid
        )
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_archive, files)):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + _ROW_BYTES
            if buffered_bytes >= MAX_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches(archives_df, parse_batches, RECORD_SCHEMA)


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse the plain or gzipped archives in the binary ``content`` column into :data:`RECORD_SCHEMA` rows.

    ``status`` and ``headers`` are null unless the record is an HTTP response, and ``payload`` holds the remaining
    bytes. A null or empty archive yields no records. A corrupt section yields one ``malformed`` row with the
    error message as its payload. Subsequent records are still read unless decompression fails.
    """
    return _extract_records(archives_df.select("content"), io.BytesIO)


def _open_file(path: str) -> BinaryIO:
    filesystem, file_path = FileSystem.from_uri(quote(path, safe="/:@"))
    return filesystem.open_input_stream(
        file_path, compression=None, buffer_size=_READ_BYTES
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives of any size from ``path``, with the same output as :func:`parse_archives`.

    Spark distributes the file paths and each task streams its files record by record, so they must be accessible
    to PyArrow. If they are not, load them with Spark's ``binaryFile`` source and use :func:`parse_archives`.
    """
    return _extract_records(
        spark.read.format("binaryFile").load(path).select("path"), _open_file
    )
