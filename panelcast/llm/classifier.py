"""A fastText-style text classifier using learned subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams. A softmax layer maps that mean to class probabilities. Scores depend only on the text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_texts, utf8_bytes
from panelcast.llm.columns import null_to_empty
from panelcast.llm.subwords import SubwordHasher
from panelcast.llm.workers import prepare_workers
from panelcast.runtime import materialize

# Executors average the shard models in this many slices, so the driver collects only one model.
_NUM_SLICES = 128


def _average_slice(copies: pa.Table) -> pa.Table:
    buffers = copies.sort_by("shard")["values"].to_pylist()
    mean = np.mean([np.frombuffer(buffer, np.float32) for buffer in buffers], axis=0)
    return pa.table({"slice": copies["slice"][:1], "values": [mean.tobytes()]})


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, plus the weights and biases of the softmax layer."""

    subwords: SubwordHasher
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def flatten(self) -> np.ndarray:
        """Copy all parameters into a single flat array."""
        return np.concatenate([self.vectors, self.output, self.bias], axis=None)

    def with_parameters(self, params: np.ndarray) -> "SubwordModel":
        """Return a model of the same shape from ``params``, ordered as in ``flatten``."""
        vectors, output, bias = np.split(
            params, np.cumsum([self.vectors.size, self.output.size])
        )
        vectors = vectors.reshape(self.vectors.shape)
        output = output.reshape(self.output.shape)
        return replace(self, vectors=vectors, output=output, bias=bias)

    def step(
        self, buckets: np.ndarray, weights: np.ndarray, label: int, lr: float
    ) -> None:
        """Apply one in-place SGD step on the cross-entropy loss of a single example.

        Each layer's update is normalized by the squared norm of its input, so the mean embedding
        moves equally for long and short texts, and noisy labels cannot make the weights diverge.
        """
        embeddings = self.vectors.take(buckets, axis=0)
        mean = weights @ embeddings
        error = _softmax(mean @ self.output + self.bias)
        error[label] -= 1
        if len(buckets):
            embeddings -= np.outer(
                weights * (lr / (weights @ weights)), self.output @ error
            )
            self.vectors[buckets] = embeddings
        self.output[:] -= np.outer(mean * (lr / (1 + mean @ mean)), error)
        self.bias[:] -= lr * error

    def with_probabilities(self, docs: DataFrame) -> DataFrame:
        """Add per-class ``probabilities``. Text with no words is scored from the biases alone.

        Both layers are linear, so tasks only need each bucket's contribution to the logits.
        """
        subwords = self.subwords
        bias = self.bias.astype(np.float64)
        bucket_logits = np.ascontiguousarray((self.vectors @ self.output).T)

        def predict_proba(text: bytes) -> np.ndarray:
            means = [
                bucket_logits.take(family, axis=1).mean(axis=1, dtype=np.float64)
                for family in subwords.families(text)
            ]
            return _softmax(bias + sum(means) / max(1, len(means)))

        return map_texts(docs, "probabilities", pa.list_(pa.float64()), predict_proba)


@dataclass(frozen=True)
class SubwordClassifier:
    """Trains a ``SubwordModel`` by stochastic gradient descent.

    Up to ``max_examples`` labelled documents are sampled by id hash, without truncation, and split
    into shards of about ``shard_examples``. In each of the ``epochs``, a task makes ``passes``
    passes over its shard, and the shard models are then averaged. The learning rate decays linearly
    from ``rate`` to 0. The result does not depend on partitioning or cluster size.
    """

    classes: int = 2
    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    max_examples: int = 12_000
    shard_examples: int = 1_500
    epochs: int = 3
    passes: int = 3
    rate: float = 0.4
    seed: int = 1234

    def initial_model(self) -> SubwordModel:
        """Return an untrained model that predicts uniform class probabilities."""
        output = np.random.default_rng(self.seed).normal(
            size=(self.dimensions, self.classes)
        )
        return SubwordModel(
            self.subwords,
            np.zeros((1 << self.subwords.bits, self.dimensions), np.float32),
            (output / np.linalg.norm(output, axis=0)).astype(np.float32),
            np.zeros(self.classes, np.float32),
        )

    def examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the training sample: ``text``, ``label`` and the sampling hash ``draw``.

        Labels that are null, out of range or match no document are ignored. A document appears once
        per distinct label. If several texts share an id, the lexicographically smallest is used.
        """
        sampled_labels = (
            labels.filter(F.col("label").between(0, self.classes - 1))
            .select("doc_id", F.col("label").cast("int"))
            .distinct()
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .withColumn("draw", F.xxhash64("doc_id", "label", F.lit(self.seed)))
            .orderBy("draw")
            .limit(self.max_examples)
        )
        return (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("draw", "label")
            .agg(F.min(null_to_empty()).alias("text"))
        )

    def fit(self, docs: DataFrame, labels: DataFrame) -> SubwordModel:
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0-based ``label``).

        Returns the initial model if there are no usable labels.
        """
        prepare_workers(docs.sparkSession)
        examples = materialize(self.examples(docs, labels))
        num_shards = math.ceil(examples.count() / self.shard_examples)
        model = self.initial_model()
        for epoch in range(self.epochs if num_shards else 0):
            model = self._epoch(model, examples, num_shards, epoch)
        return model

    def _epoch(
        self, model: SubwordModel, examples: DataFrame, num_shards: int, epoch: int
    ) -> SubwordModel:
        def train_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("draw")
            trained = self.descend(
                model, table["text"].to_pylist(), table["label"].to_numpy(), epoch
            )
            slices = [
                part.tobytes()
                for part in np.array_split(trained.flatten(), _NUM_SLICES)
            ]
            shard_ids = pa.repeat(table["shard"][0], _NUM_SLICES)
            return pa.table(
                {"shard": shard_ids, "slice": np.arange(_NUM_SLICES), "values": slices}
            )

        shard_id = F.pmod("draw", F.lit(num_shards)).cast("int")
        averaged_slices = (
            examples.select(
                shard_id.alias("shard"), "draw", "label", utf8_bytes().alias("text")
            )
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "shard int, slice bigint, values binary")
            .groupBy("slice")
            .applyInArrow(_average_slice, "slice bigint, values binary")
            .collect()
        )
        param_bytes = b"".join(values for _, values in sorted(averaged_slices))
        return model.with_parameters(np.frombuffer(param_bytes, np.float32))

    def descend(
        self,
        base_model: SubwordModel,
        texts: list[bytes],
        labels: np.ndarray,
        epoch: int,
    ) -> SubwordModel:
        """Return a copy of ``base_model`` trained for one epoch on a single shard."""
        model = base_model.with_parameters(base_model.flatten())
        bags = [self.subwords.bag(text) for text in texts]
        rng = np.random.default_rng([self.seed, epoch])
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(self.passes)])
        for step, index in enumerate(order):
            progress = (epoch + step / len(order)) / self.epochs
            model.step(*bags[index], labels[index], self.rate * (1 - progress))
        return model
