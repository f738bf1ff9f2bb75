import math
import random

import pytest
from pyspark.sql.functions import lit

from starsift.llm.queries import repeated_passages
from starsift.llm.substrings import remove_repeated_passages
from tests.llm.support import assert_matches_reference_sql, make_documents, random_text
from tests.support import assert_rows_equal


def brute_force_deduplicate(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sorted(results, key=repr)


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = repeated_passages(spark, sample_tables)
    assert_matches_reference_sql(result_df, "repeated_passages", sample_tables)


@pytest.mark.parametrize(
    ("window", "bucket_rows"), [(50, 512), (50, 4), (9, 16), (1, 64)]
)
def test_removed_words_match_brute_force(spark, spread_out, window, bucket_rows):
    rng = random.Random(window)
    passage = random_text(90, "passage").split()
    texts = [
        f"{random_text(rng.randint(0, 40), n)} {' '.join(passage[rng.randint(0, 45) :])} end{n % 9}"
        for n in range(120)
    ]
    texts += ["".join(rng.choices(["a ", "A\t\n", "é\xa0 "], k=300)) for _ in range(20)]
    texts += [
        "la " * 3000,
        "la\n" * 50,
        "la " * 49,
        f"{random_text(100_000, 1)} {texts[0]}",
        "",
        None,
    ]
    rows = [(rng.randint(-100, 200), text) for text in texts]
    rows += [
        (None, texts[1]),
        (None, random_text(70, "x")),
        (None, random_text(70, "x")),
        *rows[:10],
    ]
    result_rows = remove_repeated_passages(
        make_documents(spark, rows), window, bucket_rows
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in result_rows
    ]
    assert sorted(actual, key=repr) == brute_force_deduplicate(rows, window)


def test_returns_spans_and_text_despite_column_name_collisions(spark):
    docs_df = make_documents(spark, [(1, "a b c"), (2, "x\n\na  b c\ty "), (3, None)])
    extra_cols = {name: lit("own") for name in ("rank", "spans", "n_words")}
    assert_rows_equal(
        remove_repeated_passages(docs_df.withColumns(extra_cols), window=3),
        [(1, 3, 0, [], "a b c"), (2, 5, 3, [(1, 4)], "x\n\ny "), (3, 0, 0, [], None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
