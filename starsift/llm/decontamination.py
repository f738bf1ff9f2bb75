"""Detect and remove benchmark contamination in training documents.

A word-level suffix automaton is built from the benchmark items and sent to every task. Documents
are scanned map-side, so the corpus is read once and not shuffled. A benchmark too large for one
automaton is split into size-bounded shards, at the cost of one pass per shard and one join.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    sort_array,
    unhex,
)

from starsift.llm.arrays import (
    RaggedArray,
    list_array,
    counts_to_offsets,
    concat_ranges,
    struct_array,
    make_text_udf,
)
from starsift.llm.sharding import assign_shards, text_bytes
from starsift.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from starsift.llm.tables import pack_row, settle, unpack_row
from starsift.llm.words import (
    ALPHANUMERIC,
    CUT_FIELDS,
    SPANS_TYPE,
    Page,
    Words,
    remove_word_spans,
)
from starsift.operators.reshape import union_all
from starsift.operators.skew import lookup_join

# An automaton needs about 80x its text size in memory to build, and about 10x once built.
AUTOMATON_TEXT_BYTES = 2**22

_NO_WINDOW = -1


class MatchThresholds(NamedTuple):
    """A match must span at least ``words`` words or the fraction ``coverage`` of its item."""

    words: int = 10
    coverage: float = 1.0


class _ItemIndex:
    """A suffix automaton over items, plus their windows (the shortest qualifying n-grams)."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        words = Words(Page.of(items["text"]).lower(), ALPHANUMERIC)
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = words.spellings().unique()
        tokens = self._tokens(words)
        self._automaton = automaton = SuffixAutomaton(tokens)

        min_words = (
            np.ceil(thresholds.coverage * words.counts)
            .clip(1, thresholds.words)
            .astype(np.int64)
        )
        states, lengths = automaton.stream(tokens)
        ends = np.flatnonzero(lengths >= min_words[tokens.owners])
        item_idx = words.text_of(ends)
        keys = (
            automaton.suffix_states(states[ends], min_words[item_idx]) << 32
            | min_words[item_idx]
        )
        windows, counts = np.unique(keys, return_counts=True)
        window_states, self._sizes = np.divmod(windows, 2**32)
        self._holders = RaggedArray(
            item_idx[np.argsort(keys)], counts_to_offsets(counts)
        )

        # Windows ending at the same position form a linked list, from longest to shortest.
        self._longest = np.full(len(automaton.links), _NO_WINDOW)
        np.maximum.at(self._longest, window_states, np.arange(len(window_states)))
        for state in np.argsort(automaton.longest)[1:]:
            if self._longest[state] == _NO_WINDOW:
                self._longest[state] = self._longest[automaton.links[state]]
        is_same_state = np.diff(window_states, prepend=-1) == 0
        inherited = self._longest[automaton.links[window_states]]
        self._shorter = np.where(
            is_same_state, np.arange(len(window_states)) - 1, inherited
        )

    def _tokens(self, words: Words) -> RaggedArray:
        token_ids = pc.index_in(words.spellings(), self._vocabulary).fill_null(UNKNOWN)
        return RaggedArray(token_ids.to_numpy().astype(np.int64), words.offsets)

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return a 2 x N array with the last word index and window index of each match."""
        states, lengths = self._automaton.stream(self._tokens(words))
        ends = np.arange(len(states))
        windows = self._longest[states]
        matches = []
        while not matches or len(ends):
            has_window = windows != _NO_WINDOW
            ends = ends[has_window]
            windows = windows[has_window]
            matches.append(
                np.stack([ends, windows])[:, self._sizes[windows] <= lengths[ends]]
            )
            windows = self._shorter[windows]
        return np.hstack(matches)

    def _items(
        self, text_idx: np.ndarray, windows: np.ndarray, num_rows: int
    ) -> pa.ListArray:
        text_idx, windows = np.divmod(np.unique(text_idx << 32 | windows), 2**32)
        starts = self._holders.offsets[windows]
        counts = self._holders.offsets[windows + 1] - starts
        pairs = (
            np.repeat(text_idx, counts) << 32
            | self._holders.values[concat_ranges(starts, counts)]
        )
        text_idx, item_idx = np.divmod(np.unique(pairs), 2**32)
        return list_array(text_idx, self._ids.take(item_idx), num_rows)

    def scan(self, texts: pa.Array, known_spans: pa.ListArray) -> pa.StructArray:
        """Remove the matched windows and ``known_spans`` from the texts."""
        page = Page.of(texts)
        words = Words(page.lower(), ALPHANUMERIC)
        ends, windows = self._occurrences(words)
        matched_spans = (ends + 1 - self._sizes[windows], ends + 1)
        starts, stops = np.hstack([matched_spans, words.numbered_spans(known_spans)])
        item_ids = self._items(words.text_of(ends), windows, len(texts))
        return struct_array(
            **remove_word_spans(page, words, starts, stops), item_ids=item_ids
        )


class Benchmark:
    """Benchmark items (``item_id``, ``text``) to exclude from training documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    An item without words never matches. Rows sharing an ID are one item with multiple texts.
    Items with a null ID are still matched, but are omitted from ``item_ids``.
    """

    def __init__(
        self,
        items: DataFrame,
        thresholds: MatchThresholds = MatchThresholds(),
        shard_bytes: int = AUTOMATON_TEXT_BYTES,
    ):
        """Shard the items so each automaton holds at most ``shard_bytes`` of text plus one item."""
        items = items.select("item_id", "text").distinct()
        size = text_bytes("text")
        num_shards = math.ceil((items.agg(F.sum(size)).first()[0] or 1) / shard_bytes)
        self._parts = [items]
        if num_shards > 1:
            sharded = assign_shards(items, num_shards, size, ["item_id"])
            self._parts = [
                sharded.filter(col("shard") == shard) for shard in range(num_shards)
            ]
        self._limits = thresholds
        self._id_list = f"array<{items.schema['item_id'].dataType.simpleString()}>"

    def _scan(self, shard: DataFrame, known_spans: Column | None = None) -> Column:
        index = _ItemIndex(shard.toArrow(), self._limits)
        scan_udf = make_text_udf(index.scan, f"{CUT_FIELDS}, item_ids {self._id_list}")
        return scan_udf("text", lit(known_spans).cast(SPANS_TYPE))

    def _findings(
        self, texts: DataFrame, shards: list[DataFrame]
    ) -> Iterator[DataFrame]:
        for shard in shards:
            scanned = texts.select("digest", self._scan(shard).alias("found"))
            hits = scanned.filter("found.n_removed > 0")
            yield settle(
                hits.select("digest", "found.spans", "found.item_ids").distinct(),
                "hits",
            )

    def _examine(self, df: DataFrame) -> DataFrame:
        """Return ``row``, ``text`` and a ``found`` struct with the matches from all shards."""
        *other_shards, last_shard = self._parts
        known_spans, known_ids = None, array()
        if other_shards:
            df = df.withColumn("digest", unhex(sha2("text", 256)))
            aggs = (
                flatten(collect_list(name)).alias(name)
                for name in ("spans", "item_ids")
            )
            known_hits = (
                union_all(self._findings(df, other_shards)).groupBy("digest").agg(*aggs)
            )
            df = lookup_join(df, known_hits, "digest", "left")
            known_spans = col("spans")
            known_ids = coalesce("item_ids", array())
        item_ids = sort_array(array_compact(array_union("found.item_ids", known_ids)))
        return df.withColumn("found", self._scan(last_shard, known_spans)).select(
            "row", "text", col("found").withField("item_ids", item_ids).alias("found")
        )

    def find_in(self, documents: DataFrame) -> DataFrame:
        """Annotate each document with the benchmark matches in its ``text``.

        Adds ``n_words``, ``n_hit`` (number of words in qualifying matches), ``hit_spans`` (merged
        spans of those words), ``item_ids`` (sorted IDs of the matched items) and ``clean_text``
        (the text with matched words removed). Existing columns with these names are overwritten,
        and all others are preserved.

        Each row is scanned independently and in full, so duplicate rows are preserved with
        identical results and no ID is required. Null or empty text has no words and is unchanged.
        """
        scanned = self._examine(documents.select(pack_row(), "text"))
        output_columns = {
            "n_words": col("found.n_words"),
            "n_hit": col("found.n_removed"),
            "hit_spans": col("found.spans"),
            "item_ids": col("found.item_ids"),
            "clean_text": coalesce("found.remainder", "text"),
        }
        return unpack_row(scanned, output_columns)

    def remove_from(
        self,
        documents: DataFrame,
        max_hit_ratio: float = 0.5,
        length_column: str | None = None,
    ) -> DataFrame:
        """Remove benchmark matches from ``text``, preserving the input columns.

        A document is dropped if the fraction of matched words exceeds ``max_hit_ratio``, or if
        removing a span creates a new match from the surrounding words. Documents without a match
        are unchanged, including duplicates and those without text. If ``length_column`` is given,
        it is set to the new character count for each modified text.
        """
        scanned = self._examine(documents.select(pack_row(), "text"))
        cleaned_row = col("row").withField("text", coalesce("found.remainder", "text"))
        if length_column:
            length = coalesce(F.length("found.remainder"), col("row")[length_column])
            cleaned_row = cleaned_row.withField(length_column, length)
        within_threshold = scanned.filter(
            col("found.n_removed") <= max_hit_ratio * col("found.n_words")
        ).select(cleaned_row.alias("row"), col("found.remainder").alias("text"))
        return (
            self._examine(within_threshold)
            .filter("found.n_removed = 0")
            .select("row.*")
        )
