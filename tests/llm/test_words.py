import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.arrays import (
    CHUNK_BYTES,
    RaggedArray,
    chunk_slices,
    align_batches_to_groups,
    counts_to_offsets,
)
from starsift.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from starsift.llm.words import ALPHANUMERIC, Page, Words, remove_word_spans

TEXTS = st.lists(st.none() | st.text("aB7_é\0 \t\n\x1f\xa0😀", max_size=40), max_size=6)
SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4)


def make_page(texts: list[str | None]) -> Page:
    return Page.of(pa.array(texts, pa.string()))


def decode_words(words: Words) -> list[list[str]]:
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


def make_ragged(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.array(sum(rows, []), np.int64), counts_to_offsets([len(row) for row in rows])
    )


@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    assert decode_words(Words(make_page(texts))) == [
        re.findall("[^ \t-\r]+", t or "") for t in texts
    ]
    assert decode_words(Words(make_page(texts).lower(), ALPHANUMERIC)) == [
        re.findall("[^\0-/:-`{-\x7f]+", (text or "").replace("B", "b"))
        for text in texts
    ]


@given(st.lists(st.text("a\0", min_size=1, max_size=30).map("a".__add__), max_size=30))
def test_hashes_match_iff_words_are_equal(words):
    words += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, *words]
    hashes = Words(make_page([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_remove_word_spans_merges_overlaps_and_preserves_other_bytes():
    page = make_page([" a\tb c\n\nd e ", "f g", "h"])
    result = remove_word_spans(
        page, Words(page), np.array([1, 1, 4, 5]), np.array([2, 3, 5, 6])
    )
    assert result["remainder"].to_pylist() == [" a\td ", "g", None]
    assert result["n_removed"].to_pylist() == [3, 1, 0]
    assert result["spans"][0].as_py() == [
        {"start": 1, "stop": 3},
        {"start": 4, "stop": 5},
    ]


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a", None, "b" * 3 * CHUNK_BYTES, "", "c" * CHUNK_BYTES])
    chunks = [texts[chunk_slice] for chunk_slice in chunk_slices(texts)]
    assert len(chunks) == 3 and pa.concat_arrays(chunks) == texts


def test_groups_are_not_split_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4])]
    actual = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert actual == [[1], [2, 2, 2, 2], [3], [4]]


@given(SEQUENCES, SEQUENCES)
def test_suffix_automaton_tracks_longest_match_at_each_position(items, texts):
    texts = [*texts, sum(items, [])]
    item_strings = ["".join(map(str, item)) for item in items]
    expected = [
        max(
            length
            for length in range(end + 1)
            if not length
            or any(
                "".join(map(str, text[end - length : end])) in s for s in item_strings
            )
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    vocabulary = set(sum(items, []))
    encoded_texts = make_ragged(
        [
            [token if token in vocabulary else UNKNOWN for token in text]
            for text in texts
        ]
    )
    assert (
        SuffixAutomaton(make_ragged(items)).stream(encoded_texts)[1].tolist()
        == expected
    )
