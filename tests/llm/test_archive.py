import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import length, lit

from starsift.llm import archive as archive_module
from starsift.llm.archive import ContentArchive, index_captures
from starsift.llm.queries import archived_pages
from starsift.llm.tables import read_corpus_table
from starsift.llm.warc import (
    RECORD_END,
    extract_header_field,
    parse_records,
    read_warc,
    write_warc,
)
from tests.llm.support import assert_matches_reference_sql, write_corpus
from tests.support import assert_rows_equal, create_df

PAGE_COLUMNS = "page_id long, url string, html string"
RECORD_COLUMNS = "head binary, payload binary"
BINARY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"


def make_record(headers: bytes, block: bytes) -> bytes:
    """Build a WARC record with the unusual but valid spacing and casing other writers may use."""
    return b"WARC/1.0\r\n%bcontent-LENGTH:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


RECORDS = [
    make_record(b"WARC-Type: warcinfo\r\nNote: folded\r\n \xff line\r\n", b""),
    make_record(b"warc-type:\tresource\r\n", BINARY),
    make_record(
        b"Content-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\nWARC-Type: no\n\n" + BINARY,
    ),
    make_record(
        b"Content-Type: application/http\r\n",
        b"HTTP/1.1 200 OK\r\nA:  b\r\n\r\n" + BINARY,
    ),
]


def members(content: bytes) -> list[bytes]:
    decompressed = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return decompressed


def test_archived_pages_matches_reference_sql(
    spark, spread_out, sample_tables, tmp_path
):
    pages = read_corpus_table(spark, sample_tables, "pages")
    htmls = [None, "", "x" * 999, "é" * 500, pages.first().html] * 40 + [
        "long " * 4_000_000
    ] * 2
    edge_cases = create_df(
        spark, PAGE_COLUMNS, [(-1 - n, None, html) for n, html in enumerate(htmls)]
    )
    tables = write_corpus(tmp_path, pages=pages.union(edge_cases))
    assert_matches_reference_sql(
        archived_pages(spark, tables), "archived_pages", tables
    )


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS))
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc(spark, str(tmp_path / "in")))
    assert_rows_equal(
        archive.payloads(), [(hashlib.sha256(p).digest(), p) for p in (b"", BINARY)]
    )
    warc_types = (
        archive.heads()
        .select("position", extract_header_field("head", "WARC-Type"))
        .distinct()
    )
    assert_rows_equal(warc_types, enumerate(["warcinfo", "resource", None, None]))

    sorted_records = archive.records().sort("file", "position")
    write_warc(sorted_records, str(tmp_path / "out"), records_per_file=3)
    written = [
        members(path.read_bytes()) for path in sorted(tmp_path.glob("out/*.warc.gz"))
    ]
    assert sum(written, []) == RECORDS * 2 and max(map(len, written)) <= 3


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(0), lambda df: df.withColumn("payload", lit(b"?"))]
)
def test_missing_or_corrupt_payload_raises(spark, tmp_path, damage):
    archive = ContentArchive(spark, str(tmp_path / "good"))
    archive.store_records(
        create_df(spark, RECORD_COLUMNS, [(b"head", b"payload"), (None, None)])
    )
    assert_rows_equal(archive.records(), [(b"head", b"payload"), (None, b"")])
    archive.heads().write.parquet(str(tmp_path / "bad" / "heads"))
    damage(archive.payloads()).write.parquet(str(tmp_path / "bad" / "payloads"))
    with pytest.raises(Exception, match="missing or altered payload"):
        ContentArchive(spark, str(tmp_path / "bad")).records().collect()


def test_payload_hash_collision_raises(spark, tmp_path, monkeypatch):
    # Use a weak digest so that payloads of equal length collide.
    weak_digest = length("payload").cast("string").cast("binary").alias("address")
    monkeypatch.setattr(archive_module, "_address", lambda payload: weak_digest)
    records = create_df(spark, RECORD_COLUMNS, [(b"head", b"one"), (b"head", b"two")])
    with pytest.raises(Exception, match="different payloads have the address"):
        ContentArchive(spark, str(tmp_path)).store_records(records)


def test_skewed_payloads_are_deduplicated_and_round_trip(spark, spread_out, tmp_path):
    records = [
        (b"head %d" % n, b"payload %d" % (n if n % 3 else 0)) for n in range(600)
    ]
    archive = ContentArchive(spark, str(tmp_path))
    archive.store_records(create_df(spark, RECORD_COLUMNS, records))
    assert archive.payloads().count() == 401
    assert_rows_equal(archive.records(), records)


# Each file has one valid record followed by deliberately corrupt data.
@pytest.mark.parametrize(
    "content",
    [
        RECORDS[1] + RECORDS[2][:-9],
        RECORDS[1] + b"WARC/1.0\r\nNo: length",
        RECORDS[1] + b"junk",
        gzip.compress(RECORDS[1]) + gzip.compress(RECORDS[2])[:30],
    ],
    ids=["cut", "no length", "junk", "cut member"],
)
def test_reports_corruption_after_valid_records(content):
    (head, payload, first_error), (_, _, second_error) = parse_records(content)
    assert (
        head + payload + RECORD_END == RECORDS[1]
        and first_error is None
        and second_error
    )


def test_handles_edge_case_pages_and_column_name_collisions(spark, tmp_path):
    # The URL attempts CRLF header injection.
    html = "p" * 1000
    malicious_url = "http://a/ b\r\nWARC-Type: revisit"
    rows = [
        (7, malicious_url, html),
        (7, malicious_url, html),
        (None, "", html),
        (None, None, None),
    ]
    colliding_columns = {
        name: lit("own") for name in ("size", "address", "head", "copies")
    }
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store_pages(
        create_df(spark, PAGE_COLUMNS, rows).withColumns(colliding_columns)
    )
    write_warc(archive.records(), str(tmp_path / "out"))
    escaped_url = "http://a/%20b%0D%0AWARC-Type:%20revisit"
    assert_rows_equal(
        index_captures(read_warc(spark, str(tmp_path / "out"))).drop("payload_digest"),
        [
            (7, 1000, "response", None, escaped_url),
            (7, 1000, "revisit", 7, escaped_url),
            (None, 1000, "revisit", 7, "about:blank"),
            (None, 0, "response", None, "about:blank"),
        ],
    )
    assert (
        archive.heads()
        .select(extract_header_field("head", "WARC-Record-ID"))
        .distinct()
        .count()
        == 4
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    tables = write_corpus(tmp_path, pages=create_df(spark, PAGE_COLUMNS, []))
    assert archived_pages(spark, tables).isEmpty()
