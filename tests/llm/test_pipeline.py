from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array

import corpus_pipeline
from starsift.llm.tables import read_corpus_table, settle
from tests.llm.support import random_text, write_corpus
from tests.support import assert_rows_equal, create_df

BENCHMARK_TEXT = random_text(25, "item")
EXTRA_COLUMNS = ("row", "digest", "score", "size", "copies", "slot")


def write_test_corpus(
    spark, output_dir, doc_rows: list[tuple], label_rows: list[tuple]
) -> str:
    rows = [
        (n, text, None, (None, "a", "b")[(n or 0) % 3], len(text or ""))
        for n, text in doc_rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return write_corpus(
        output_dir,
        documents=create_df(spark, schema, rows).withColumns(
            dict.fromkeys(EXTRA_COLUMNS, lit("own"))
        ),
        labels=create_df(spark, "doc_id long, quality int", label_rows),
        benchmark=create_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]),
    )


def count_doc_texts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.select("doc_id", "text").collect()))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, random_text(80, n)) for n in range(90)]
    clean_rows += [
        (90, None),
        (91, ""),
        (None, random_text(80, "no id")),
        (92, random_text(3000, "long")),
    ]
    # Synthetic low-quality documents: uppercase words with exclamation marks.
    spam_rows = [
        (n, random_text(80, n).upper().replace(" ", "!! ")) for n in range(100, 140)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, f"{clean_rows[2][1]} more"),
    ]
    contaminated_row = (300, f"{random_text(80, 'leak')} {BENCHMARK_TEXT}")
    label_rows = [(n, int(n < 100)) for n in [*range(60), 91, *range(100, 130)]]
    tables = write_test_corpus(
        spark,
        tmp_path,
        [*clean_rows, *spam_rows, *duplicate_rows, contaminated_row],
        label_rows,
    )

    outputs = [read_corpus_table(spark, tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(settle(stage(spark, outputs[-1], tables), name))
    raw_df, filtered_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = (
        outputs
    )
    assert all(df.dtypes == raw_df.dtypes for df in outputs[:-1])
    assert count_doc_texts(filtered_df) == Counter(
        [*clean_rows, *duplicate_rows, contaminated_row]
    )
    assert count_doc_texts(deduplicated_df) == Counter([*clean_rows, contaminated_row])
    assert count_doc_texts(decontaminated_df) == Counter(
        [*clean_rows, (300, contaminated_row[1].removesuffix(BENCHMARK_TEXT))]
    )
    assert decontaminated_df.filter("n_chars != length(text)").isEmpty()

    def count_words(df: DataFrame) -> int:
        return sum(
            len((text or "").split()) for _, text in count_doc_texts(df).elements()
        )

    assert count_doc_texts(mixed_df) <= count_doc_texts(
        decontaminated_df
    ) + count_doc_texts(decontaminated_df)
    assert (
        abs(count_words(mixed_df) - 1.5 * count_words(decontaminated_df))
        <= (3000 + 80 + 80) / 2
    )
    assert_rows_equal(sharded_df.drop("shard", "slot"), mixed_df.drop("slot"))
    slots_df = sharded_df.groupBy("shard").agg(sort_array(collect_list("slot")))
    assert all(
        0 <= shard < 24 and slots == list(range(len(slots)))
        for shard, slots in slots_df.collect()
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_test_corpus(spark, tmp_path, [], [])
    )
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
