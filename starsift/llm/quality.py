"""A quality classifier: logistic regression on hashed word n-grams.

Scoring is one map-side sparse dot product per document and requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starsift.llm.arrays import RaggedArray, make_text_udf
from starsift.llm.logistic import (
    FtrlConfig,
    SparseRows,
    fit,
    sigmoid,
    sample_training_examples,
)
from starsift.llm.words import ALPHANUMERIC, PUNCTUATION, Page, Words, hash_ngrams
from starsift.session import cached

# Below 0.5 to favour recall: dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3

_REPEAT_MARKER = 1


def word_grams(texts: pa.Array) -> SparseRows:
    """Extract case-sensitive hashed features: word unigrams, bigrams and punctuation runs.

    A word that repeats the previous word is replaced with a fixed marker, so that immediate
    repetition produces the same feature for any word.
    """
    page = Page.of(texts)
    words = Words(page, ALPHANUMERIC)
    punctuation = Words(page, PUNCTUATION)
    hashes, (bigram_starts, bigram_offsets) = words.hashes(), words.windows(2)
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = (
        _REPEAT_MARKER
    )
    return SparseRows.of(
        RaggedArray(hash_ngrams(hashes, 1), words.offsets),
        RaggedArray(hash_ngrams(hashes, 2)[bigram_starts], bigram_offsets),
        RaggedArray(punctuation.hashes(), punctuation.offsets),
    )


class QualityModel(NamedTuple):
    """Scores each text independently, so identical texts get the same score and no id is needed.

    Null text is treated as empty, and empty text is scored from the model's intercept alone.
    """

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(word_grams(texts).dot(self.weights)[:, 0]))

        return make_text_udf(score_batch, "double")(text)

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Keep rows whose ``text`` reaches ``min_score``, preserving all columns and duplicates."""
        return documents.filter(self.score("text") >= min_score)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 8192,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    At most ``examples_per_class`` documents are sampled from each class. Rows with a null id, text
    or quality are skipped, duplicate rows count once, and other columns are ignored. A model
    trained on no examples scores every text 0.5.
    """
    class_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    with cached(
        sample_training_examples(documents, class_labels, [0, 1], examples_per_class)
    ) as examples:
        return QualityModel(fit(examples, word_grams, np.array([[0], [1]]), ftrl))
