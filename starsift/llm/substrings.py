"""Deduplicate passages across documents using super-k-mer partitioning.

A window's *minimiser* is the smallest hash of the shorter word n-grams inside it. Identical windows
have the same minimiser, and adjacent windows usually do. Each run of windows sharing a minimiser,
a *super-k-mer*, is therefore shuffled as a single string to that minimiser's bucket, where sorting
the windows by their words groups the duplicates (Li et al., "Memory efficient minimum substring
partitioning", 2013).

Minimisers are counted first. Super-k-mers whose minimiser occurs in no other document are not
shuffled, and oversized buckets are split. Each sub-bucket deduplicates locally and emits only its
earliest occurrences, as 128-bit digests, for a final comparison across sub-buckets.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starsift.llm.arrays import (
    chunk_batches,
    align_batches_to_groups,
    find_run_offsets,
    struct_array,
    make_text_udf,
)
from starsift.llm.tables import settle
from starsift.llm.words import CUT_FIELDS, Page, Words, remove_word_spans, hash_ngrams
from starsift.operators.dedupe import DIGEST_BYTES
from starsift.operators.skew import lookup_join

# Documents are keyed by their rank in id order plus a text hash, because ids may not be unique.
_DOCUMENT_KEY = ["rank", "text_hash"]
_DOCUMENT_KEY_FIELDS = "rank long, text_hash long"
_MAX_RANK = 2**63 - 1
# Cap the windows per super-k-mer, since repetitive text can keep one minimiser indefinitely.
_MAX_WINDOWS = 2**10

Batches = Iterator[pa.RecordBatch]


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY} | columns
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pack_super_kmers(batches: Batches) -> Batches:
    """Extract the candidate super-k-mers from each text, skipping consecutive duplicate rows."""
    last_key = None
    for batch in chunk_batches(batches, "text"):
        keys = list(zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEY)))
        batch = batch.filter(
            [key != prev_key for key, prev_key in zip(keys, [last_key, *keys])]
        )
        last_key, page = keys[-1], Page.of(batch["text"])
        row_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        bucket, is_split, start, *byte_range = batch["wanted"].flatten().flatten()
        byte_starts, byte_ends = (
            (page.text_starts[row_indices] + bound.to_numpy()).tolist()
            for bound in byte_range
        )
        packed = pa.array(
            [page.data[low:high] for low, high in zip(byte_starts, byte_ends)],
            pa.binary(),
        )
        yield _build_keyed_batch(
            batch,
            row_indices,
            bucket=bucket,
            is_split=is_split,
            start=start,
            packed=packed,
        )


class _Windows(NamedTuple):
    size: int
    minimiser_words: int

    def locate_super_kmers(self, batches: Batches) -> Batches:
        """Yield each super-k-mer's minimiser, first word index and byte range within its text."""
        for batch in chunk_batches(batches, "text"):
            words = Words(Page.of(batch["text"]))
            ngram_hashes = hash_ngrams(words.hashes(), self.minimiser_words).view(
                np.int64
            )
            windows = words.windows(self.size)
            minimisers = _sliding_minimum(
                ngram_hashes, self.size - self.minimiser_words + 1
            )
            minimisers = minimisers[windows.values]
            row_indices = windows.owners
            positions = windows.values - words.offsets[row_indices]
            run_offsets = find_run_offsets(
                row_indices, minimisers, positions // _MAX_WINDOWS
            )
            first_windows = run_offsets[:-1]
            last_windows = run_offsets[1:] - 1
            text_starts = words.page.text_starts[row_indices[first_windows]]
            yield _build_keyed_batch(
                batch,
                row_indices[first_windows],
                minimiser=minimisers[first_windows],
                start=positions[first_windows].astype(np.int32),
                low=(words.starts[windows.values[first_windows]] - text_starts).astype(
                    np.int32
                ),
                high=(
                    words.ends[windows.values[last_windows] + self.size - 1]
                    - text_starts
                ).astype(np.int32),
            )

    def _sorted_ranks(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return dense ranks that are equal if and only if two windows have identical words."""
        token_ids = words.spellings().dictionary_encode().indices.to_numpy()
        window_tokens = sliding_window_view(token_ids, self.size)[starts]
        window_type = pa.binary(self.size * token_ids.itemsize)
        windows = pa.Array.from_buffers(
            window_type, len(starts), [None, pa.py_buffer(window_tokens)]
        )
        return pc.rank(windows, tiebreaker="dense").to_numpy().astype(np.int64) - 1

    def find_repeats(self, batches: Batches) -> Batches:
        """Yield duplicate spans, plus unresolved windows from split buckets with a ``digest``."""
        for batch in align_batches_to_groups(
            chunk_batches(batches, "packed"), "bucket"
        ):
            words = Words(Page.of(batch["packed"]))
            windows = words.windows(self.size)
            starts = windows.values
            row_indices = windows.owners
            positions = (
                starts + (batch["start"].to_numpy() - words.offsets[:-1])[row_indices]
            ).astype("i4")
            group_ids = self._sorted_ranks(words, starts)
            doc_ranks = batch["rank"].to_numpy()[row_indices]
            min_ranks = np.full(len(starts), _MAX_RANK)
            np.minimum.at(min_ranks, group_ids, doc_ranks)
            is_duplicate = doc_ranks > min_ranks[group_ids]

            duplicates = np.flatnonzero(is_duplicate)
            run_offsets = find_run_offsets(
                row_indices[duplicates], duplicates - np.arange(len(duplicates))
            )
            first_windows = duplicates[run_offsets[:-1]]
            last_windows = duplicates[run_offsets[1:] - 1]
            unresolved = np.flatnonzero(
                ~is_duplicate & np.asarray(batch["is_split"])[row_indices]
            )
            byte_starts = words.starts[starts[unresolved]].tolist()
            byte_ends = words.ends[starts[unresolved] + self.size - 1].tolist()
            normalized = (
                b" ".join(words.page.data[low:high].split())
                for low, high in zip(byte_starts, byte_ends)
            )
            digests = [
                hashlib.sha256(window).digest()[:DIGEST_BYTES] for window in normalized
            ]
            yield _build_keyed_batch(
                batch,
                row_indices[np.append(first_windows, unresolved)],
                start=positions[np.append(first_windows, unresolved)],
                stop=positions[np.append(last_windows, unresolved)] + self.size,
                digest=pa.array([None] * len(first_windows) + digests, pa.binary()),
            )


def _find_shared_super_kmers(
    documents: DataFrame, windows: _Windows, bucket_rows: int
) -> DataFrame:
    """Collect each document's super-k-mers with a shared minimiser, and assign their buckets."""
    schema = f"{_DOCUMENT_KEY_FIELDS}, minimiser long, start int, low int, high int"
    super_kmers = documents.select(*_DOCUMENT_KEY, "text").mapInArrow(
        windows.locate_super_kmers, schema
    )
    super_kmers = settle(super_kmers, "minimisers")
    shared_minimisers = (
        super_kmers.groupBy("minimiser")
        .agg(
            count("*").alias("count"),
            (F.min("rank") < F.max("rank")).alias("is_shared"),
        )
        .filter("is_shared")
        .select("minimiser", ceil(col("count") / bucket_rows).alias("parts"))
    )
    salt = pmod(xxhash64(*_DOCUMENT_KEY, "start"), "parts")
    bucket = col("minimiser").bitwiseXOR(salt).alias("bucket")
    candidate = struct(
        bucket, (col("parts") > 1).alias("is_split"), "start", "low", "high"
    )
    by_document = lookup_join(super_kmers, shared_minimisers, "minimiser").groupBy(
        *_DOCUMENT_KEY
    )
    return settle(by_document.agg(collect_set(candidate).alias("wanted")), "wanted")


def _find_repeated_spans(
    documents: DataFrame, windows: _Windows, bucket_rows: int
) -> DataFrame:
    """Return the ``spans`` of duplicate windows for each document that has any."""
    packed = documents.join(
        _find_shared_super_kmers(documents, windows, bucket_rows), _DOCUMENT_KEY
    ).mapInArrow(
        _pack_super_kmers,
        f"{_DOCUMENT_KEY_FIELDS}, bucket long, is_split boolean, start int, packed binary",
    )
    buckets = packed.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"{_DOCUMENT_KEY_FIELDS}, start int, stop int, digest binary"
    candidates = buckets.mapInArrow(windows.find_repeats, schema)
    # Each digest comes from at most one document per sub-bucket. Resolved spans need no comparison,
    # so they get their own partition keys to avoid skew on the null digest.
    is_resolved = isnull("digest")
    span = struct("start", "stop")
    digest_window = Window.partitionBy(
        "digest", when(is_resolved, F.hash(*_DOCUMENT_KEY, "start"))
    )
    with_min_rank = candidates.withColumn("earliest", F.min("rank").over(digest_window))
    duplicates = with_min_rank.filter(is_resolved | (col("rank") > col("earliest")))
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(collect_set(span).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words(Page.of(texts))
    return struct_array(
        **remove_word_spans(words.page, words, *words.numbered_spans(spans))
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, bucket_rows: int = 512
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    For each row, returns the integer ``doc_id``, ``n_words``, ``n_removed``, the merged
    ``removed_spans`` and the remaining ``text``. Words are split on ASCII whitespace and compared
    exactly. Windows are matched against the original input, before any removal. Each minimiser's
    bucket is split into sub-buckets of about ``bucket_rows`` super-k-mers, which does not affect
    the result.

    Null, empty and short texts are unchanged, and repetition within a document does not cause
    removal. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids rank last. Other columns are ignored, and empty input produces no rows.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    # Longer minimisers produce fewer chance matches but increase the overlap between super-k-mers.
    windows = _Windows(window, minimiser_words=max(1, window // 3))
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    keyed = documents.select("doc_id", "text", rank, xxhash64("text"))
    keyed = keyed.toDF("doc_id", "text", *_DOCUMENT_KEY)
    with_spans = lookup_join(
        keyed, _find_repeated_spans(keyed, windows, bucket_rows), _DOCUMENT_KEY, "left"
    )
    return with_spans.withColumn(
        "cut", make_text_udf(_remove_spans, CUT_FIELDS)("text", "spans")
    ).select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        col("cut.spans").alias("removed_spans"),
        coalesce("cut.remainder", "text").alias("text"),
    )
