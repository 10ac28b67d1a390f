"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each task trains on
its own shard of the examples, and Spark averages the per-shard accumulators between sweeps. L1 regularisation keeps
most weights at zero, and a text is scored from the dot product of its sparse feature vector with the weights.

N-grams are computed over both words and word shapes: the classes of a word's first and last bytes, and whether it
repeats the previous word. Shapes let signals such as all caps, menus and keyword stuffing generalise to unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hustings.llm.arrays import (
    unique_per_segment,
    segment_ids,
    splitmix64,
    text_chunk_slices,
)
from hustings.llm.columns import select_id_and_text, text_or_empty
from hustings.llm.shipping import ship_library
from hustings.llm.words import Words, ngram_hashes
from hustings.sources.scratch import materialized

ACCEPT_THRESHOLD = 0.7
_FEATURE_BITS = 18
_NGRAM_LENGTHS = (1, 2)
_CHUNK_BYTES = 1 << 18
_SHARD_BYTES = 4 << 20
# Accumulators are summed in fixed point at this resolution, so the model does not depend on task order.
_RESOLUTION = 2.0**-32
# Byte classes: one each for digits, uppercase letters, and lowercase or non-ASCII letters. Punctuation maps to itself.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Training runs ``sweeps`` rounds, each making ``passes`` passes over every shard."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05
    sweeps: int = 2
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the accumulated gradients ``z`` and squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one training example. Its two rows are ``z`` and ``n``."""
        z, n = state[0, features], state[1, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is high quality."""
        margins = [
            np.bincount(
                segment_ids(offsets), self.weights[features] * values, len(offsets) - 1
            )
            for features, values, offsets in _extract_features(texts)
        ]
        return _sigmoid(np.concatenate(margins) + self.weights[-1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, computed only from each row's full ``text``. Other columns are preserved.

        Null or empty text is scored by the bias alone. Identical texts score the same. Empty input gives empty output.
        """
        return docs.withColumn("score", self._score_column(docs.sparkSession))

    def keep_good(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score_column(docs.sparkSession) >= threshold)

    def _score_column(self, spark: SparkSession) -> Column:
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.scores(texts))

        return quality(text_or_empty())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on ``docs`` joined to ``labels`` on ``doc_id``, where ``quality`` is 1 (good) or 0.

    At most ``max_examples`` labelled documents are sampled, by hash. Labels with a null id, an invalid value or no
    matching document are ignored, multiple labels for one id are averaged, and rows are deduplicated. Other columns
    are ignored. With no training examples there is no basis for rejecting a text, so the model scores every text 0.9.
    """
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs)
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with materialized(
        texts.join(broadcast(sampled_labels), "doc_id").distinct()
    ) as examples:
        n_examples, n_bytes = examples.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        if not n_examples:
            return QualityModel(
                np.append(np.zeros(1 << _FEATURE_BITS), np.log(0.9 / 0.1))
            )
        state = np.zeros((2, (1 << _FEATURE_BITS) + 1))
        for sweep in range(optimizer.sweeps):
            state = _train_sweep(
                examples,
                min(n_examples, n_bytes // _SHARD_BYTES + 1),
                sweep,
                state,
                optimizer,
            )
    return QualityModel(optimizer.weights(*state))


def _train_sweep(
    examples: DataFrame, shards: int, seed: int, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    """Train on each shard independently, starting from ``state``, and return the averaged state."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        bias_idx = local_state.shape[1] - 1
        vectors = [
            (
                np.append(features[start:end], bias_idx),
                np.append(values[start:end], 1.0),
            )
            for features, values, offsets in _extract_features(
                shard["text"].combine_chunks()
            )
            for start, end in pairwise(offsets)
        ]
        for _ in range(optimizer.passes):
            for vector, label in zip(vectors, shard["label"].to_pylist()):
                optimizer.update(local_state, *vector, label)
        delta = np.rint((local_state - broadcast_state.value) / _RESOLUTION).astype(
            np.int64
        )
        updated_idx = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {
                "feature": updated_idx,
                "z": delta[0, updated_idx],
                "n": delta[1, updated_idx],
            }
        )

    hashed = examples.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    sharded = hashed.withColumn("shard", pmod("draw", lit(shards))).repartition(
        shards, "shard"
    )
    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature long, z long, n long"
    )
    totals = (
        deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    averaged_state = state.copy()
    averaged_state[:, totals["feature"].to_numpy()] += np.stack(
        [totals["z"], totals["n"]]
    ) * (_RESOLUTION / shards)
    return averaged_state


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse vectors for each chunk of texts: feature indices, square-root term frequencies and offsets."""
    for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
        words = Words.of(texts[chunk])
        hashes = words.hashes()
        sequences = (hashes, _word_shape_hashes(words, hashes))
        ngrams = [
            ngram_hashes(sequence, words.offsets, n)
            for sequence in sequences
            for n in _NGRAM_LENGTHS
        ]
        buckets = (np.stack(ngrams, axis=1).ravel() >> (64 - _FEATURE_BITS)).astype(
            np.int32
        )
        features, counts, offsets = unique_per_segment(
            buckets, len(ngrams) * words.offsets
        )
        yield features, np.sqrt(
            counts / np.repeat(np.diff(words.offsets), np.diff(offsets))
        ), offsets


def _word_shape_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    first_shape = _BYTE_SHAPES[words.data[words.starts]]
    last_shape = _BYTE_SHAPES[words.data[words.ends - 1]]
    return splitmix64(
        np.where(is_repeat[:-1], 1 << 17, 1 << 16 | first_shape << 8 | last_shape)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
