"""Vectorised tokenisation, word hashing and span removal for batches of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starsift.llm.arrays import (
    RaggedArray,
    list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    struct_array,
    make_text_udf,
)

# Zero-based word spans; ``stop`` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"
CUT_FIELDS = f"n_words long, n_removed long, spans {SPANS_TYPE}, remainder string"

_TEXT_SEPARATOR = b"   "
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def build_alphabet(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that marks bytes matching the pattern as word characters."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = build_alphabet(rb"[^ \t-\r]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = build_alphabet(rb"[0-9A-Za-z\x80-\xff]")
PUNCTUATION = build_alphabet(rb"[!-/:-@\[-`{-~]")


class Page(NamedTuple):
    """UTF-8 texts in one buffer, delimited by ``offsets`` and each prefixed with three spaces."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Page":
        """Pack texts, treating null as empty. Trailing padding keeps 8-byte reads in bounds."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + len(
            _TEXT_SEPARATOR
        )
        return cls(
            _TEXT_SEPARATOR.join([b"", *encoded, _TEXT_SEPARATOR * 2]),
            counts_to_offsets(sizes),
        )

    def lower(self) -> "Page":
        """Return a copy with ASCII letters lowercased, preserving byte offsets."""
        return Page(self.data.lower(), self.offsets)

    @property
    def text_starts(self) -> np.ndarray:
        return self.offsets[:-1] + len(_TEXT_SEPARATOR)

    def numbers(self, width: int) -> np.ndarray:
        """View the ``width`` bytes starting at each offset as a little-endian unsigned integer."""
        return np.ndarray(
            len(self.data) - width + 1, f"<u{width}", self.data, strides=(1,)
        )


class Words:
    """Word tokens (maximal runs of an alphabet's bytes), indexed across all texts in a page.

    Word ``w`` spans the bytes from ``starts[w]`` to ``ends[w]``. Text ``i`` has ``counts[i]``
    words, starting at word index ``offsets[i]``.
    """

    def __init__(self, page: Page, alphabet: bytes = NON_WHITESPACE):
        is_word_byte = np.frombuffer(page.data.translate(alphabet), bool)
        self.page = page
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, page.offsets, "right") // 2
        self.counts = np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each word."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self.page.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self.page.numbers(8)
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tail_blocks = blocks[self.starts[word_indices] + tail_offsets]
        tail_blocks &= _BYTE_MASKS[np.minimum(sizes[word_indices] - tail_offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(tail_blocks) + tail_offsets.view(np.uint64)),
        )
        return mix64(hashes + sizes.view(np.uint64))

    def windows(self, size: int) -> RaggedArray:
        """Return the start index of every sliding window of ``size`` words, grouped by text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return RaggedArray(
            concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)
        )

    def numbered_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert text-relative spans to page-level start and stop word indices."""
        counts = pc.list_value_length(spans).fill_null(0).to_numpy()
        base_offsets = np.repeat(self.offsets[:-1], counts)
        starts, stops = (
            field.to_numpy() + base_offsets for field in spans.flatten().flatten()
        )
        return starts, stops


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` word hashes at each position, truncating at the array's end."""
    ngram_hashes = hashes.copy()
    for shift in range(1, size):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes[:-shift] += hashes[shift:]
    return mix64(ngram_hashes)


def remove_word_spans(
    page: Page, words: Words, starts: np.ndarray, stops: np.ndarray
) -> dict[str, pa.Array]:
    """Remove possibly overlapping word spans from the page's texts and return ``CUT_FIELDS``.

    Each word is removed along with its trailing separator, and all other bytes are preserved.
    ``remainder`` is null for unchanged texts, to avoid serializing them back to the JVM.
    """
    num_rows = len(words.counts)
    num_words = len(words.starts)
    coverage_deltas = np.bincount(starts, minlength=num_words + 1) - np.bincount(
        stops, minlength=num_words + 1
    )
    removed = np.flatnonzero(np.cumsum(coverage_deltas) > 0)
    row_indices = words.text_of(removed)
    run_offsets = find_run_offsets(row_indices, removed - np.arange(len(removed)))
    span_rows = row_indices[run_offsets[:-1]]
    span_starts = removed[run_offsets[:-1]]
    span_stops = removed[run_offsets[1:] - 1] + 1

    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(page.data))[span_stops], page.offsets[span_rows + 1]
    )
    remainders = [None] * num_rows
    row_offsets = find_run_offsets(span_rows)
    text_starts = page.text_starts
    for row, low, high in zip(
        span_rows[row_offsets[:-1]], row_offsets, row_offsets[1:]
    ):
        retained_starts = [text_starts[row], *byte_ends[low:high]]
        retained_ends = [*byte_starts[low:high], page.offsets[row + 1]]
        remainders[row] = b"".join(
            page.data[a:b] for a, b in zip(retained_starts, retained_ends)
        )

    start, stop = (
        (bounds - words.offsets[span_rows]).astype(np.int32)
        for bounds in (span_starts, span_stops)
    )
    return {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(np.bincount(row_indices, minlength=num_rows)),
        "spans": list_array(span_rows, struct_array(start=start, stop=stop), num_rows),
        "remainder": pa.array(remainders, pa.binary()).view(pa.string()),
    }


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return make_text_udf(lambda texts: pa.array(Words(Page.of(texts)).counts), "long")(
        text
    )
