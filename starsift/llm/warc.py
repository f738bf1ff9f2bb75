"""Read and write WARC files (ISO 28500) on any file system that Spark supports.

Each record is a row with two binary columns. ``head`` holds the raw WARC header, followed by the
raw HTTP header if the block is an HTTP message. ``payload`` holds the rest of the block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    substring_index,
)

from starsift.llm.tables import SHUFFLE_CLEANUP_CONF
from starsift.session import session_settings
from starsift.sources import files

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 2**22
_RECORD_FIELDS = "file string, position long, head binary, payload binary, error string"
_RECORD_TYPES = (pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.string())
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d+)[ \t]*\r?\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def extract_header_field(head: Column | str, name: str) -> Column:
    """Return a WARC header field's value by case-insensitive name, or null if it is missing."""
    header = substring_index(
        make_valid_utf8(concat(head).cast("string")), "\r\n\r\n", 1
    )
    return nullif(
        regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _read_record(stream: BinaryIO, first_line: bytes) -> tuple[bytes, bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    lines = [first_line]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
        raise ValueError("the record has no Content-Length")
    if (length := int(length_match[1])) >= 2**31:
        raise ValueError("the record is too large for a Spark value")
    block = stream.read(length)
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("the record does not end where its Content-Length says")
    http_header_end = _HTTP_CONTENT_TYPE_PATTERN.search(
        header
    ) and _BLANK_LINE_PATTERN.search(block)
    payload_start = http_header_end.end() if http_header_end else 0
    return header + block[:payload_start], block[payload_start:]


def parse_records(
    content: bytes,
) -> Iterator[tuple[bytes | None, bytes | None, str | None]]:
    """Yield (head, payload, error) per record of a plain or gzipped file, up to the first error."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            yield *_read_record(stream, line), None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, None, str(error)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(records: list[tuple]) -> pa.RecordBatch:
        columns = list(map(pa.array, zip(*records), _RECORD_TYPES))
        return pa.record_batch(
            columns, ["file", "position", "head", "payload", "error"]
        )

    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, (head, payload, error) in enumerate(
                parse_records(content.as_py())
            ):
                records.append((path, position, head, payload, error))
                buffered_bytes += 0 if error else len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_batch(records)
                    records, buffered_bytes = [], 0
    if records:
        yield build_batch(records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a file or folder, with each record's ``file`` and ``position`` in it.

    A task loads one whole file at a time, so each file must be under 2 GB on disk. A corrupt file
    yields the records before the corruption, then one row with ``error`` and null head and payload.
    """
    binary_files = spark.read.format("binaryFile").load(path).select("path", "content")
    return binary_files.mapInArrow(_parse_files, _RECORD_FIELDS)


def write_warc(
    records: DataFrame,
    folder: str,
    records_per_file: int = 20_000,
    compression_level: int = 4,
) -> None:
    """Write ``head`` and ``payload`` to ``.warc.gz`` files in a folder that must not exist yet.

    Each record is a separate gzip member, as random-access readers expect. Rows with a null head
    are skipped, and a null payload is treated as empty.

    Output goes through Spark's text writer, so retried tasks leave no partial files. The writer
    requires a separator after each row, so each gzip member's trailing zero byte is used for that.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compression_level, mtime=0)
        # The last byte is the most significant byte of the uncompressed size. If it is non-zero,
        # append an empty member so the output still ends in a zero byte.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    @arrow_udf("binary")
    def compress_records(serialized: pa.Array) -> pa.Array:
        return pa.array(
            (compress_record(record.as_py()) for record in serialized), pa.binary()
        )

    spark = records.sparkSession
    serialized = concat("head", coalesce("payload", lit(b"")), lit(RECORD_END))
    compressed = records.filter(col("head").isNotNull()).select(
        compress_records(serialized).cast("string")
    )
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        writer = compressed.write.options(
            maxRecordsPerFile=records_per_file, **files.WRITE_OPTIONS
        )
        writer.text(folder, compression="none", lineSep="\0")
    for name in files.list_children(spark, folder):
        if name.endswith(".txt"):
            path = files.join(folder, name)
            files.move(spark, path, path.removesuffix(".txt") + ".warc.gz")
