import math
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, when

from starsift.llm.language import (
    LanguageModel,
    byte_grams,
    generate_codewords,
    train_language_model,
)
from starsift.llm.logistic import FEATURE_BITS, FtrlConfig, sample_training_examples
from starsift.llm.quality import train_quality_model, word_grams
from starsift.llm.queries import document_languages, is_held_out, quality_scores
from starsift.llm.tables import read_corpus_table
from tests.llm.support import make_documents, random_words, random_text, write_corpus
from tests.support import assert_rows_equal, get_executed_plan, create_df

LABEL_COLUMNS = "doc_id long, quality int"
LANGUAGE_COLUMNS = "doc_id long, text string, lang string"


def test_ftrl_update_matches_published_algorithm():
    ftrl = FtrlConfig(l1=0.05)
    texts = [random_text(9, n % 5) for n in range(12)]
    targets = [0, 1, 1] * 4
    matrix = word_grams(pa.array(texts))
    z_sums = {}
    n_sums = {}

    def compute_weight(feature: int) -> float:
        z = z_sums.get(feature, 0)
        n = n_sums.get(feature, 0)
        scale = (ftrl.smoothing + math.sqrt(n)) / ftrl.rate + ftrl.l2
        return 0 if abs(z) <= ftrl.l1 else -(z - math.copysign(ftrl.l1, z)) / scale

    for start, stop, target in zip(matrix.offsets, matrix.offsets[1:], targets):
        vector = dict(
            zip(
                matrix.features[start:stop].tolist(), matrix.values[start:stop].tolist()
            )
        )
        error = (
            1 / (1 + math.exp(-sum(compute_weight(f) * x for f, x in vector.items())))
            - target
        )
        for feature, value in vector.items():
            n, gradient = n_sums.get(feature, 0), error * value
            sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / ftrl.rate
            z_sums[feature] = (
                z_sums.get(feature, 0) + gradient - sigma * compute_weight(feature)
            )
            n_sums[feature] = n + gradient**2
    state = np.zeros((2**FEATURE_BITS, 2, 1))
    ftrl.update(state, matrix, np.array(targets)[:, None])
    assert ftrl.weights(state)[list(z_sums), 0] == pytest.approx(
        [compute_weight(f) for f in z_sums]
    )


@pytest.mark.parametrize("featurize", [word_grams, byte_grams])
def test_margin_is_independent_of_other_texts_in_batch(featurize):
    texts = pa.array(["one two", "two", None, "", "two É!", "x" * 50], pa.string())
    weights = np.random.default_rng(1).normal(size=(2, 2**FEATURE_BITS))
    unbatched_margins = [
        featurize(texts[i : i + 1]).dot(weights)[0] for i in range(len(texts))
    ]
    assert (featurize(texts).dot(weights) == unbatched_margins).all()


def test_training_sample_is_capped_per_class(spark):
    docs_df = make_documents(spark, [(i % 1000, "text") for i in range(3000)])
    labels_df = create_df(
        spark, "doc_id long, label int", [(n, int(n >= 10)) for n in range(5000)]
    )
    examples_df = sample_training_examples(docs_df, labels_df, [0, 1], per_class=64)
    assert_rows_equal(examples_df.groupBy("class").count(), [(0, 10), (1, 64)])


def test_quality_model_trains_without_held_out_labels(spark, large_tables, tmp_path):
    labels_df = read_corpus_table(spark, large_tables, "labels")
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    docs_df = read_corpus_table(spark, large_tables, "documents").select(
        "doc_id", "text"
    )
    tables = write_corpus(
        tmp_path,
        documents=docs_df,
        labels=labels_df.withColumn("quality", flipped_quality),
    )
    scores_df = quality_scores(spark, tables)
    assert (
        "Exchange" not in (plan := get_executed_plan(scores_df))
        and plan.count("ArrowEvalPython") == 1
    )
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    for quality, min_recall in ((0, 0.95), (1, 0.995)):
        is_correct = [
            r.predicted == quality for r in rows if r.held_out and r.quality == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_quality_model_handles_edge_cases_and_column_name_collisions(spark):
    # Synthetic low-quality documents: a single repeated word.
    spam_rows = [
        (100 + n, f"{word} " * 40) for n, word in enumerate(random_words(30, 1))
    ]
    rows = [
        *((n, random_text(40, n)) for n in range(30)),
        *spam_rows,
        (None, "a"),
        (60, None),
        spam_rows[0],
    ]
    label_rows = [(doc_id, int((doc_id or 0) < 100)) for doc_id, _ in rows] + [
        (1, None),
        (2, 7),
    ]
    extra_cols = {name: lit("own") for name in ("label", "class", "quality", "score")}
    train_df = make_documents(spark, rows).withColumns(extra_cols)
    labels_df = create_df(spark, LABEL_COLUMNS, label_rows).withColumn("text", lit(1))
    model = train_quality_model(train_df, labels_df)
    good_rows = [
        (None, random_text(50, "new")),
        (1, random_text(200_000, "long")),
        (1, random_text(200_000, "long")),
    ]
    test_df = make_documents(
        spark, [*good_rows, (2, f"{random_text(100, 'start')} {'unseen ' * 200_000}")]
    )
    assert_rows_equal(
        model.keep_good(test_df.withColumns(extra_cols)),
        [(*r, *["own"] * 4) for r in good_rows],
    )
    blank_scores_df = (
        make_documents(spark, [(1, None), (2, "")])
        .select(model.score("text"))
        .distinct()
    )
    assert blank_scores_df.count() == 1 and 0 < blank_scores_df.first()[0] < 1


def test_quality_model_handles_empty_training_set(spark):
    model = train_quality_model(
        make_documents(spark, []), create_df(spark, LABEL_COLUMNS, [])
    )
    assert_rows_equal(
        make_documents(spark, [(1, "text")]).select(model.score("text")), [(0.5,)]
    )
    assert model.keep_good(make_documents(spark, [])).isEmpty()


def test_language_model_trains_without_held_out_labels(spark, sample_tables, tmp_path):
    labeled_df = read_corpus_table(spark, sample_tables, "documents")
    masked_df = labeled_df.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    )
    result_df = document_languages(spark, write_corpus(tmp_path, documents=masked_df))
    assert (
        "Exchange" not in (plan := get_executed_plan(result_df))
        and plan.count("over_chunks(") == 1
    )
    rows = result_df.filter("held_out").join(labeled_df, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(("languages", "wrong_bits"), [(2, 0), (4, 1), (5, 3), (40, 7)])
def test_decode_corrects_bit_errors(languages, wrong_bits):
    codewords = generate_codewords(languages)
    margins = 3.0 * (2 * codewords - 1)
    margins[:, :wrong_bits] *= -1
    model = LanguageModel([], codewords, np.empty(0), np.ones(codewords.shape))
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))
    assert model.decode(0 * margins) == pytest.approx(1 / languages)


def test_identifies_many_languages_with_edge_cases_and_column_name_collisions(spark):
    # Synthetic languages with disjoint alphabets.
    alphabets = ["abc", "def", "ghi", "jkl", "äöü", "αβγ", "абв", "一二三"]

    def make_text(alphabet: str, seed: object, num_words: int = 20) -> str:
        return " ".join(random_words(num_words, seed, alphabet))

    rows = [(n, make_text(alphabets[n % 8], n), alphabets[n % 8]) for n in range(80)]
    rows += [rows[0], (None, "xyz", "lost"), (90, None, "lost"), (91, "xyz", None)]
    extra_cols = {name: lit("own") for name in ("label", "class", "score")}
    model = train_language_model(
        create_df(spark, LANGUAGE_COLUMNS, rows).withColumns(extra_cols)
    )
    cases = [
        (make_text(alphabet, "new"), alphabet, False)
        for alphabet in [*alphabets, "abc"]
    ]
    cases += [
        (f"{make_text('abc', 1, 500)} {make_text('def', 1, 200_000)}", "def", False)
    ]
    cases += [(text, "und", True) for text in (None, "", "12 + 3 😀")]
    test_df = make_documents(spark, [(None, case[0]) for case in cases])
    result_df = model.identify(test_df.withColumns(extra_cols))
    assert_rows_equal(result_df.select("text", "lang_pred", "ambiguous"), cases)
    assert model.languages == sorted(alphabets)
    assert (
        model.identify(make_documents(spark, [(1, make_text("xyz", 1))]))
        .first()
        .ambiguous
    )
    assert model.identify(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "guess"), [([], ("und", 0.0)), ([(1, "a", "en")], ("en", 1.0))]
)
def test_language_model_handles_fewer_than_two_languages(spark, rows, guess):
    model = train_language_model(create_df(spark, LANGUAGE_COLUMNS, rows))
    assert_rows_equal(
        model.identify(make_documents(spark, [(1, "b")])).select("lang_pred", "score"),
        [guess],
    )


def test_model_unpickles_without_starsift_installed():
    model = LanguageModel(
        ["en"], generate_codewords(1), np.zeros((1, 1)), np.ones((1, 1))
    )
    script = "import pickle, sys; sys.modules['starsift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(model), check=True
    )
