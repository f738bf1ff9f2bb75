"""Logistic regression on hashed n-grams, trained with follow-the-regularised-leader (FTRL).

The examples are partitioned into shards. In each epoch, every shard starts from the same state and
applies the updates of McMahan et al., "Ad click prediction: a view from the trenches", 2013. Spark
then averages the results per feature. Only the fixed-size model is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from starsift.llm.arrays import RaggedArray, chunk_batches, list_array, find_run_offsets
from starsift.llm.tables import settle
from starsift.operators.skew import top_n_per_group

FEATURE_BITS = 18

_EXAMPLES_PER_SHARD = 2**11
_MINIBATCH_SIZE = 2**5


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has the features and values in ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, *ngram_hashes: RaggedArray) -> "SparseRows":
        """Build rows of square-rooted relative frequencies from each text's n-gram hashes.

        Rows have unit L2 norm regardless of text length. Each text also includes feature 0 once,
        as a bias term that dominates for texts with few other features.
        """
        num_rows = len(ngram_hashes[0].counts)
        dtype = np.uint32 if num_rows < 2 ** (32 - FEATURE_BITS) else np.uint64
        row_prefixes = np.arange(num_rows + 1, dtype=dtype) << FEATURE_BITS
        keys = [row_prefixes[:-1]]
        totals = 1 + sum(ngrams.counts for ngrams in ngram_hashes)
        for hashes, offsets in ngram_hashes:
            features = (hashes >> (8 * hashes.itemsize - FEATURE_BITS)).astype(
                dtype, copy=False
            )
            keys.append(np.repeat(row_prefixes[:-1], np.diff(offsets)) | features)
        keys = np.sort(np.concatenate(keys))
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        offsets = np.searchsorted(keys, row_prefixes)
        frequencies = np.divide(
            np.diff(run_offsets), np.repeat(totals, np.diff(offsets)), dtype=np.float32
        )
        return cls(
            (keys & (2**FEATURE_BITS - 1)).astype(np.int64),
            np.sqrt(frequencies),
            offsets,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margins, with one output column per row of ``weights``."""
        products = (
            coefficients[self.features] * self.values for coefficients in weights
        )
        starts = self.offsets[:-1]
        return np.column_stack(
            [np.add.reduceat(terms, starts, dtype=float) for terms in products]
        )


Featurizer = Callable[[pa.Array], SparseRows]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters: learning rate, its smoothing, L1 and L2 penalties, and epoch count."""

    rate: float = 20.0
    smoothing: float = 1.0
    l1: float = 0.001
    l2: float = 0.001
    passes: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted and squared gradient sums on axis 1 of ``state``."""
        grad_sums = state[:, 0]
        squared_grad_sums = state[:, 1]
        curvature = (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        return (grad_sums.clip(-self.l1, self.l1) - grad_sums) / curvature

    def update(self, state: np.ndarray, rows: SparseRows, targets: np.ndarray) -> None:
        """Update ``state`` in place, row by row. Each row has a binary target per classifier."""
        for (start, stop), target in zip(pairwise(rows.offsets), targets):
            features = rows.features[start:stop]
            values = rows.values[start:stop]
            active_state = state[features]
            weights = self.weights(active_state)
            prev_norm = np.sqrt(active_state[:, 1])
            gradient = np.outer(values, sigmoid(values @ weights) - target)
            active_state[:, 1] += gradient * gradient
            active_state[:, 0] += (
                gradient
                - (np.sqrt(active_state[:, 1]) - prev_norm) / self.rate * weights
            )
            state[features] = active_state


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, classes: Sequence[object], per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` full texts per class, shuffled into shards with their class index.

    ``labels`` has the columns ``doc_id`` and ``label``. Sampling uses a hash of the id, so it is
    deterministic. Null ids, null texts and labels outside ``classes`` are skipped. Each id counts
    once per distinct label, using its first text in binary sort order.
    """
    class_index = array_position(lit(list(classes)), col("label")).cast("int") - 1
    eligible = (
        labels.select("doc_id", class_index.alias("class"))
        .filter("class >= 0")
        .distinct()
    )
    eligible = eligible.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Sample a few rows from each of many hash buckets so a large class is not sent to one task.
    num_buckets = math.ceil(per_class / _MINIBATCH_SIZE)
    id_hash = xxhash64("doc_id")
    bucketed = eligible.withColumn("lot", pmod(id_hash, num_buckets))
    sampled = top_n_per_group(
        bucketed, ["class", "lot"], [id_hash], per_class // num_buckets
    )
    sampled = settle(sampled.select("doc_id", "class"), "examples")
    texts = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = (
        texts.groupBy("doc_id", "class").agg(F.min("text").alias("text")).dropna()
    )
    num_shards = max(1, math.ceil(sampled.count() / _EXAMPLES_PER_SHARD))
    sharded = examples.repartitionById(num_shards, pmod(F.hash("doc_id"), num_shards))
    return sharded.sortWithinPartitions(xxhash64("class", "doc_id")).select(
        "text", "class"
    )


def _train_epoch(
    examples: DataFrame,
    featurize: Featurizer,
    codewords: np.ndarray,
    ftrl: FtrlConfig,
    initial_state: np.ndarray,
) -> np.ndarray:
    state_width = initial_state[0].size

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state.copy()
        for batch in chunk_batches(batches, "text"):
            ftrl.update(
                state, featurize(batch["text"]), codewords[batch["class"].to_numpy()]
            )
        updated_features = np.flatnonzero((state != initial_state).any(axis=(1, 2)))
        row_indices = np.repeat(np.arange(len(updated_features)), state_width)
        states = list_array(
            row_indices,
            pa.array(state[updated_features].ravel()),
            len(updated_features),
        )
        yield pa.record_batch([updated_features, states], ["feature", "state"])

    by_feature = examples.mapInArrow(
        train_partition, "feature long, state array<float>"
    ).groupBy("feature")
    mean_exprs = (avg(col("state")[i]).cast("float") for i in range(state_width))
    features, states = (
        by_feature.agg(array(*mean_exprs).alias("state")).toArrow().columns
    )
    state = initial_state.copy()
    averages = states.combine_chunks().flatten().to_numpy()
    state[features.to_numpy()] = averages.reshape(-1, *initial_state.shape[1:])
    return state


def fit(
    examples: DataFrame, featurize: Featurizer, codewords: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Train one binary classifier per column of ``codewords`` and return a weight row for each.

    Each row of ``codewords`` holds one class's targets. The examples are read once per epoch, so
    they should be cached. If there are no examples, all weights are 0.
    """
    state = np.zeros((2**FEATURE_BITS, 2, codewords.shape[1]), np.float32)
    for _ in range(ftrl.passes):
        state = _train_epoch(
            examples, featurize, codewords.astype(np.float32), ftrl, state
        )
    return np.ascontiguousarray(ftrl.weights(state).T)
