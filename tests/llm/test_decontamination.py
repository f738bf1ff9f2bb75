import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from starsift.llm.decontamination import Benchmark, MatchThresholds
from starsift.llm.queries import benchmark_contamination
from tests.llm.support import assert_matches_reference_sql, make_documents, random_text
from tests.support import assert_rows_equal, get_executed_plan, create_df

ITEM_COLUMNS = "item_id long, text string"
# Synthetic benchmark items.
QUESTION = "Which of the seven rivers that cross the valley is the longest one?"
RIDDLE = "What has four legs in the morning and two at noon"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    text: str | None, items: list[tuple], thresholds: MatchThresholds
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(
            thresholds.words, math.ceil(thresholds.coverage * len(item_words))
        )
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = benchmark_contamination(spark, sample_tables)
    assert_matches_reference_sql(result_df, "benchmark_contamination", sample_tables)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("limits", "part_bytes"),
    [
        (MatchThresholds(), 10**6),
        (MatchThresholds(7, 0.6), 10**6),
        (MatchThresholds(), 500),
    ],
)
def test_detected_contamination_matches_brute_force(spark, limits, part_bytes):
    rng = random.Random(1)

    def make_text(num_words: int) -> str:
        return "".join(rng.choice(["a ", "A, ", "é\n", "b_"]) for _ in range(num_words))

    items = [(i % 25, make_text(rng.randint(4, 24))) for i in range(30)]
    items += [(None, make_text(5)), (40, None), (41, " ?"), (42, "Lone"), items[0]]
    rows = [
        (n, f"{make_text(60)}{rng.choice(items)[1]} É {make_text(9)}")
        for n in range(60)
    ]
    rows += [
        (None, "a lone word"),
        (70, None),
        (71, ""),
        rows[0],
        (72, make_text(3000)),
    ]
    benchmark = Benchmark(create_df(spark, ITEM_COLUMNS, items), limits, part_bytes)
    result_df = benchmark.find_in(make_documents(spark, rows))
    result_df = result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_rows_equal(
        result_df,
        [(doc_id, *brute_force(text, items, limits)) for doc_id, text in rows],
    )


def test_removes_matched_passages_and_drops_unrecoverable_documents(spark):
    prefix = random_text(30, 1)
    suffix = random_text(30, 2)
    long_text = random_text(200_000, 3)
    head, tail = QUESTION.split(" cross ")
    clean_rows = [
        (4, prefix),
        (4, prefix),
        (None, None),
        (5, ""),
        (6, f"{head} {suffix}"),
    ]
    rows = [
        (0, f"{prefix}\n{QUESTION.upper()}\n{suffix}"),
        (1, f"Quiz: {QUESTION}"),
        (2, f"{prefix} {head} {RIDDLE} cross {tail}"),
        (3, f"{long_text} {RIDDLE}"),
        *clean_rows,
    ]
    benchmark = Benchmark(create_df(spark, ITEM_COLUMNS, enumerate([QUESTION, RIDDLE])))
    docs_df = make_documents(spark, rows).withColumn("n_chars", lit(-1))
    decontaminated_rows = [(0, f"{prefix}\n{suffix}"), (3, f"{long_text} ")]
    assert_rows_equal(
        benchmark.remove_from(docs_df, length_column="n_chars"),
        [(*row, len(row[1])) for row in decontaminated_rows]
        + [(*row, -1) for row in clean_rows],
    )


def test_handles_column_name_collisions_and_empty_inputs(spark):
    extra_cols = {name: lit("own") for name in ("row", "found", "a.b", "N_Hit")}
    docs_df = make_documents(
        spark, [(1, f"{RIDDLE} {random_text(20, 1)}")]
    ).withColumns(extra_cols)
    benchmark = Benchmark(
        create_df(spark, "item_id string, text string", [("riddle", RIDDLE)])
    )
    result = benchmark.find_in(docs_df).first()
    assert (result.row, result["a.b"], result.n_hit, result.item_ids) == (
        "own",
        "own",
        11,
        ["riddle"],
    )
    assert benchmark.remove_from(docs_df).first()[1:] == (
        random_text(20, 1),
        *["own"] * 4,
    )
    assert benchmark.remove_from(make_documents(spark, [])).isEmpty()
    assert_rows_equal(
        Benchmark(create_df(spark, ITEM_COLUMNS, [])).remove_from(docs_df), docs_df
    )
