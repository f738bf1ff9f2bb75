"""A content-addressed web archive: each distinct payload is stored once, keyed by its SHA-256.

Raw headers are stored in a separate table along with their payload's address, so the archive can be
searched without reading any pages. A join reconstructs the original records byte for byte and
verifies each payload against its address. Payloads are bucketed by address, so that join shuffles
the headers, and the bulk of the archive is shuffled only on write.
"""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    isnull,
    length,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from starsift.llm.buckets import read_bucketed, write_bucketed
from starsift.llm.tables import SHUFFLE_CLEANUP_CONF, pack_row, settle, unpack_row
from starsift.llm.warc import extract_header_field
from starsift.operators.dedupe import COPIES, count_copies
from starsift.operators.reshape import union_all
from starsift.operators.skew import (
    COPY_NUMBER,
    forget_partitioning,
    lookup_join,
    repeat_rows,
)
from starsift.session import session_settings
from starsift.sources import files

# Below this size, a revisit record would save little more than its longer header costs.
MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"
# A payload referenced by more records than this would skew the task that reads its bucket.
HOT_PAYLOAD_THRESHOLD = 16

# The standard WARC profile for revisits whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_TIME = datetime.fromtimestamp(0, timezone.utc)


def _to_bytes(column: str) -> Column:
    return coalesce(col(column).cast("binary"), lit(b""))


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_record_id(*columns: str) -> Column:
    """Build a deterministic version 8 UUID from the given columns."""
    hex_digest = sha2(to_json(struct(*columns)), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _escape_target_uri(url: str) -> Column:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    unsafe = r"[\x00-\x20\x7f]"
    escaped = transform(
        split(url, f"(?={unsafe})|(?<={unsafe})"),
        lambda part: when(part.rlike(unsafe), concat(lit("%"), F.hex(part))).otherwise(
            part
        ),
    )
    safe_url = when(col(url).rlike(unsafe), array_join(escaped, "")).otherwise(col(url))
    return coalesce(nullif(safe_url, lit("")), lit("about:blank"))


def _build_page_headers(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build the header (``head``) and payload ``address`` of each page's WARC record."""
    payload = _to_bytes("html")
    metadata = pages.select(
        "page_id", "url", _address(payload), sha1(payload), length(payload)
    ).toDF("page_id", "url", "address", "sha1", "size")
    # Number duplicate rows so that every record gets a unique id.
    numbered = settle(repeat_rows(count_copies(metadata), COPIES), "pages")
    captures = numbered.withColumns(
        {
            "id": _build_record_id("page_id", "url", "address", COPY_NUMBER),
            "uri": _escape_target_uri("url"),
        }
    )
    large_payload_groups = captures.filter(col("size") >= min_revisit_bytes).groupBy(
        "address"
    )
    originals = large_payload_groups.agg(
        F.max(struct("page_id", "id", "uri")).alias("holder")
    )

    is_revisit = coalesce(col("holder.id") != col("id"), lit(False))
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("holder.id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("holder.uri")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            PAGE_ID_FIELD: col("page_id").cast("long"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return lookup_join(captures, originals, "address", "left").select(
        "page_id",
        concat(warc_header, http_header).cast("binary").alias("head"),
        when(is_revisit, _address(lit(b""))).otherwise(col("address")).alias("address"),
    )


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``address``, using an independent checksum to detect collisions."""
    checksum = xxhash64("payload")
    collision_error = raise_error(
        concat(lit("different payloads have the address "), F.hex("address"))
    )
    payload = when(F.min(checksum) == F.max(checksum), first("payload")).otherwise(
        collision_error
    )
    hashed_payloads = payloads.select(_address(col("payload")), "payload")
    return hashed_payloads.groupBy("address").agg(payload.alias("payload"))


def _join_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join headers to bucketed payloads, spreading hot keys across tasks to avoid skew."""
    counts = headers.groupBy("address").count()
    hot_keys = settle(
        counts.filter(col("count") > HOT_PAYLOAD_THRESHOLD).drop("count"), "popular"
    )

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return forget_partitioning(df.join(hot_keys, "address", how))

    join_inputs = [
        (filter_by_hot_keys(headers, "anti"), payloads),
        (filter_by_hot_keys(headers, "semi"), filter_by_hot_keys(payloads, "semi")),
    ]
    # Use a sort-merge join: compressed pages can look small enough to broadcast when they are not.
    return union_all(
        left.join(right.hint("merge"), "address", "left") for left, right in join_inputs
    )


class ContentArchive(NamedTuple):
    """A write-once archive stored as ``heads`` and ``payloads`` tables in a folder."""

    spark: SparkSession
    folder: str

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        options = files.WRITE_OPTIONS | {"compression": "zstd"}
        with session_settings(self.spark, SHUFFLE_CLEANUP_CONF):
            deduplicated = _deduplicate_payloads(payloads)
            write_bucketed(
                deduplicated, files.join(self.folder, "payloads"), "address", **options
            )
            # Write headers last so they never reference a missing payload.
            headers.write.options(**options).parquet(files.join(self.folder, "heads"))

    def store_records(self, records: DataFrame) -> None:
        """Archive rows with ``head`` and ``payload`` columns, such as the output of ``read_warc``.

        Duplicate rows and extra columns are preserved, except that an existing ``address`` column
        is overwritten. A null payload is read back as empty.
        """
        headers = records.withColumn("address", _address(_to_bytes("payload"))).drop(
            "payload"
        )
        self._store(headers, records.select(_to_bytes("payload").alias("payload")))

    def store_pages(
        self,
        pages: DataFrame,
        captured_at: datetime = _UNKNOWN_TIME,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Archive one record per row of ``page_id`` (integer), ``url`` and ``html``.

        The payload is the full HTML in UTF-8, or empty if null. Among identical payloads of at
        least ``min_revisit_bytes``, the record with the highest page id is the response and the
        rest are revisits; smaller payloads are always responses. Null ids rank lowest, and ties,
        including duplicate rows, yield exactly one response. A null or empty URL becomes
        ``about:blank``. Other columns are ignored, and empty input produces an empty archive.
        """
        headers = _build_page_headers(pages, captured_at, min_revisit_bytes)
        self._store(headers, pages.select(_to_bytes("html").alias("payload")))

    def heads(self) -> DataFrame:
        return self.spark.read.parquet(files.join(self.folder, "heads"))

    def payloads(self) -> DataFrame:
        return read_bucketed(self.spark, files.join(self.folder, "payloads"))

    def records(self) -> DataFrame:
        """The heads with their ``payload``. Reading a missing or altered payload is an error."""
        joined = _join_payloads(
            self.heads().select(pack_row(), "address"), self.payloads()
        )
        integrity_error = raise_error(
            concat(lit("missing or altered payload "), F.hex("address"))
        )
        is_intact = _address(col("payload")) == col("address")
        verified = when(is_intact, col("payload")).otherwise(integrity_error)
        return unpack_row(joined, {"payload": verified}).drop("address")


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_warc``, resolving revisits to responses.

    The columns are ``page_id``; ``payload_bytes`` and the SHA-1 ``payload_digest``, both computed
    from the response's actual bytes; ``record_type``; ``refers_to``, the page id of a revisit's
    response; and ``url``. Columns derived from a missing response are null. A corrupt file raises
    an error.
    """
    corrupt_file_error = raise_error(concat_ws(": ", "file", "error"))
    header = when(isnull("error"), col("head")).otherwise(corrupt_file_error)
    metadata = records.select(
        extract_header_field(header, PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_header_field(header, "WARC-Target-URI").alias("url"),
        extract_header_field(header, "WARC-Record-ID").alias("id"),
        extract_header_field(header, "WARC-Refers-To").alias("response_id"),
    )
    metadata = settle(metadata, "captures")
    responses = metadata.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "id AS response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["response_id"]), "response_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
