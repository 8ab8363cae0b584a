"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., 2013). In each epoch, every shard's examples are
processed sequentially in a separate task, and the per-shard optimiser states are then averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from flapboard.llm.ragged import Ragged, run_offsets
from flapboard.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    map_groups,
    sanitize_text,
)
from flapboard.llm.words import Characters, shingles
from flapboard.sources.scratch import checkpoint_df

_EXAMPLES_PER_SHARD = 4000
_STATE_BLOCKS = 1024


@dataclass(frozen=True)
class NgramHasher:
    """Hash n-grams of up to ``order`` words into ``2 ** bits`` features; feature 0 is the bias.

    Case is preserved and a run of symbols counts as a word, since both help distinguish junk from
    prose. An immediately repeated n-gram also counts towards feature ``n``, so repetition is
    detected even for unseen words.
    """

    order: int = 2
    bits: int = 18

    def vectors(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's feature indices and values: sqrt(relative frequency), 1 for bias."""
        words = Characters(texts.to_pylist()).words(with_symbols=True)
        bias_keys = np.arange(len(texts) + 1) << self.bits
        keys, ngram_counts = [bias_keys[:-1]], 0
        for n in range(1, self.order + 1):
            ngrams = shingles(words, n)
            feature_indices = np.maximum(ngrams.values >> 64 - self.bits, 1).view(
                np.int64
            )
            row_prefixes = ngrams.owners << self.bits
            ngram_keys = row_prefixes | feature_indices
            keys += ngram_keys, row_prefixes[n:][ngram_keys[n:] == ngram_keys[:-n]] | n
            ngram_counts += ngrams.counts
        keys = np.sort(np.concatenate(keys))
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        features = Ragged(keys & (1 << self.bits) - 1, np.searchsorted(keys, bias_keys))
        values = np.sqrt(
            np.diff(key_offsets)
            / np.repeat(np.maximum(ngram_counts, 1), features.counts)
        )
        values[features.offsets[:-1]] = 1
        return features, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return weights minimising the regularised loss so far; 0 where ``|grad_sums| <= l1``."""
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the adjusted gradient sums and squared gradient sums in place for one example."""
        grad_sums = state[0][features]
        grad_sq_sums = state[1][features]
        weights = self.weights(grad_sums, grad_sq_sums)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_grad_sq_sums = grad_sq_sums + gradient**2
        sigma = (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums)) / self.alpha
        state[0][features], state[1][features] = (
            grad_sums + gradient - sigma * weights,
            new_grad_sq_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature."""

    grams: NgramHasher
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 32_000,
    epochs: int = 4,
    grams: NgramHasher = NgramHasher(),
    ftrl: Ftrl = Ftrl(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train the model on the full texts for at most ``max_examples`` labels, sampled by id hash.

    Labels other than 0 and 1, and those with a null id or no matching document, are ignored. Labels
    are deduplicated but documents are not, and null text is treated as empty. With no examples, all
    weights are 0. The model does not depend on row order or partitioning.
    """
    train_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("int").alias("label")
    )
    train_labels = train_labels.where("id IS NOT NULL AND label IN (0, 1)").distinct()
    train_labels = (
        train_labels.withColumn("draw", xxhash64("id"))
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    train_labels = checkpoint_df(train_labels)
    num_shards = max(ceil(train_labels.count() / _EXAMPLES_PER_SHARD), 1)
    examples = checkpoint_df(
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        .join(broadcast(train_labels), "id")
        .withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "draw", "label", "text")
        .select("shard", "label", sanitize_text("text").alias("text"))
    )

    state = np.zeros((2, 1 << grams.bits))
    for _ in range(epochs):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        train = partial(_train_shards, start=broadcast_state, grams=grams, ftrl=ftrl)
        shard_states = map_batches(
            examples, train, "block long, shard int, state array<double>"
        )
        averaged_state = map_groups(
            shard_states, "block", _average_shards, "block long, state array<double>"
        )
        if blocks := averaged_state.toArrow().sort_by("block"):
            state = Ragged.of_lists(blocks["state"].combine_chunks()).values.reshape(
                2, -1
            )
        broadcast_state.destroy()
    return QualityModel(grams, ftrl.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1 for each full text.

    Null and empty texts are scored on the bias alone. All rows are kept, including duplicates, and
    an existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> Columns:
        features, values = broadcast_model.value.grams.vectors(texts)
        products = broadcast_model.value.weights[features.values] * values
        return [_sigmoid(np.add.reduceat(products, features.offsets[:-1]))]

    return with_computed_columns(docs, sanitize_text(text), score, "score double")


def _train_shards(
    batches: Iterator[pa.RecordBatch], start: Broadcast, grams: NgramHasher, ftrl: Ftrl
) -> Iterator[Columns]:
    def iter_examples() -> Iterator[tuple]:
        for batch in batches:
            features, values = grams.vectors(batch["text"])
            shards = batch["shard"].to_pylist()
            labels = batch["label"].to_pylist()
            values = Ragged(values, features.offsets)
            yield from zip(shards, features.rows(), values.rows(), labels, strict=True)

    for shard, shard_examples in groupby(iter_examples(), itemgetter(0)):
        state = start.value.copy()
        for _, *example in shard_examples:
            ftrl.learn(state, *example)
        blocks = np.array_split(state.ravel(), _STATE_BLOCKS)
        yield range(_STATE_BLOCKS), [shard] * _STATE_BLOCKS, blocks


def _average_shards(states: pa.RecordBatch) -> Columns:
    states = states.sort_by([("block", "ascending"), ("shard", "ascending")])
    rows = Ragged.of_lists(states["state"]).rows()
    block_offsets = run_offsets(states["block"].to_numpy())
    means = [np.mean(rows[start:end], axis=0) for start, end in pairwise(block_offsets)]
    return states["block"].take(block_offsets[:-1]), means


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
