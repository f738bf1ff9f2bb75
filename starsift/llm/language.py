"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier on byte n-grams predicts each bit. A text
is assigned the language whose codeword has the lowest logistic loss, with each bit weighted by its
classifier's accuracy on that language (Escalera, Pujol and Radeva, "Loss-weighted decoding for
error-correcting output coding", 2008). Decoding therefore tolerates a few bit errors, and the
number of classifiers grows only logarithmically with the number of languages.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, explode, when

from starsift.llm.arrays import RaggedArray, list_array, struct_array, make_text_udf
from starsift.llm.logistic import FtrlConfig, SparseRows, fit, sample_training_examples
from starsift.llm.tables import pack_row, settle, unpack_row
from starsift.llm.words import Page
from starsift.session import cached

UNDETERMINED = "und"
# Bounds the model size. A column with more distinct labels is unlikely to contain languages.
MAX_LANGUAGES = 2**11

_GRAM_BYTES = (2, 4)
_GOLDEN_RATIO = 0x9E3779B1
# Lowercases ASCII letters and maps all other ASCII bytes to spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()
_RANDOM_CODE_TRIALS = 50


def byte_grams(texts: pa.Array) -> SparseRows:
    """Extract hashed UTF-8 byte 2-grams and 4-grams, treating ASCII non-letters as spaces."""
    data, offsets = Page.of(texts)
    windows = (
        Page(data.translate(_LETTER_TRANSLATION_TABLE), offsets)
        .numbers(4)[: offsets[-1]]
        .copy()
    )
    hashes_by_size = (
        (windows & (256**size - 1)) * _GOLDEN_RATIO for size in _GRAM_BYTES
    )
    return SparseRows.of(*(RaggedArray(hashes, offsets) for hashes in hashes_by_size))


def generate_codewords(num_languages: int) -> np.ndarray:
    """Generate one binary codeword per language, with a large pairwise Hamming distance.

    Uses an exhaustive code when there are few languages. Otherwise, picks the best of several
    random codes with ``10 log2(num_languages)`` bits (Allwein, Schapire and Singer, 2000).
    """
    num_bits = math.ceil(10 * math.log2(max(num_languages, 2)))
    if 2 ** (num_languages - 1) - 1 <= num_bits:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return splits >> np.arange(num_languages)[:, None] & 1

    def max_similarity(codewords: np.ndarray) -> float:
        signs = 2.0 * codewords - 1
        return (signs @ signs.T)[np.triu_indices(num_languages, 1)].max()

    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2, num_bits)
    rng = np.random.default_rng(0)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)),
        key=max_similarity,
    )


class LanguageModel(NamedTuple):
    """A trained language classifier.

    ``code`` holds the codewords and ``trust`` the decoding weights. Both have one row per language
    and one column per binary classifier. ``weights`` has one row per binary classifier.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to a probability distribution over languages."""
        loss_if_one = np.logaddexp(0, -margins)
        loss_if_zero = np.logaddexp(0, margins)
        losses = (
            loss_if_one @ (self.trust * self.code).T
            + loss_if_zero @ (self.trust * (1 - self.code)).T
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _guesses(self, texts: pa.Array) -> pa.StructArray:
        probabilities = self.decode(byte_grams(texts).dot(self.weights))
        second_score, top_score = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]))[
            :, -2:
        ].T
        top_languages = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return struct_array(
            language=top_languages, score=top_score, lead=top_score - second_score
        )

    def identify(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous``.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``.
        Ties go to the language that sorts first. A ``text`` that is null or has no letters is
        labelled ``und`` with score 0 and marked ambiguous. Each row is scored independently on its
        full text, so duplicates are kept and get the same result. Existing columns with the three
        output names are overwritten; all others are preserved.
        """
        predict_udf = make_text_udf(
            self._guesses, "language string, score double, lead double"
        )
        predictions = documents.select(
            pack_row(), "text", predict_udf("text").alias("guess")
        )
        is_known = col("text").rlike(r"\p{L}") & (col("guess.language") != UNDETERMINED)
        output_columns = {
            "lang_pred": when(is_known, col("guess.language")).otherwise(UNDETERMINED),
            "score": when(is_known, col("guess.score")).otherwise(0.0),
            "ambiguous": when(is_known, col("guess.lead") < min_score_gap).otherwise(
                True
            ),
        }
        return unpack_row(predictions, output_columns)


def _compute_classifier_weights(
    examples: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's accuracy per language, normalised to a mean of 1 per language."""

    def predict_set_bits(texts: pa.Array) -> pa.ListArray:
        row_indices, bit_indices = np.nonzero(byte_grams(texts).dot(weights) > 0)
        return list_array(row_indices, pa.array(bit_indices, pa.int32()), len(texts))

    # Append an always-set bit to count the examples per language.
    set_bits = array_append(
        make_text_udf(predict_set_bits, "array<int>")("text"), len(weights)
    )
    counts = np.zeros((len(codewords), len(weights) + 1))
    predictions = examples.select("class", set_bits.alias("bits")).select(
        "class", explode("bits")
    )
    for language, bit, count in predictions.groupBy("class", "col").count().collect():
        counts[language, bit] = count
    positive_rate = (counts[:, :-1] + 1) / (counts[:, -1:] + 2)
    accuracy = np.where(codewords, positive_rate, 1 - positive_rate)
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def train_language_model(
    documents: DataFrame,
    examples_per_language: int = 2048,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``examples_per_language`` rows per language.

    ``doc_id`` is used only for sampling. Rows with a null id, text or language, or the language
    ``und``, are skipped. Duplicate rows count once, and other columns are ignored. A model trained
    without examples predicts ``und`` for every text.
    """
    labelled = documents.select("doc_id", "text", col("lang").alias("label")).dropna()
    labelled = labelled.filter(col("label") != UNDETERMINED)
    labels = settle(labelled.drop("text"), "labels")
    languages = sorted(
        label for (label,) in labels.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = languages or [UNDETERMINED]
    codewords = generate_codewords(len(languages))
    with cached(
        sample_training_examples(documents, labels, languages, examples_per_language)
    ) as examples:
        weights = fit(examples, byte_grams, codewords, ftrl)
        return LanguageModel(
            languages,
            codewords,
            weights,
            _compute_classifier_weights(examples, codewords, weights),
        )
