"""Shared training utilities for the document classifiers: stratified sampling and optimizers."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.documents import select_keyed_texts
from feedflow.storage.scratch import Workspace

_TEXTS_PER_BATCH = 256
_LBFGS_HISTORY_SIZE = 10

# Adam's learning rate, beta1, beta2 and epsilon. The large epsilon keeps updates small for
# parameters with little supporting data.
_PACE = 0.3
_DRIFT_DECAY = 0.9
_SPREAD_DECAY = 0.99
_DAMPING = 1.0


@dataclass(frozen=True)
class SampleLimit:
    """Maximum training sample size for each of a classifier's two labels."""

    documents: int = 4_000
    text_bytes: int = 8 << 20


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts, each weighted by the number of labelled documents it represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def batches(self) -> Iterator[pa.Array]:
        """Yield the texts in batches to limit memory use during feature extraction."""
        for start in range(0, len(self.texts), _TEXTS_PER_BATCH):
            yield self.texts[start : start + _TEXTS_PER_BATCH]


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> TrainingSample:
    """Sample documents with labels 0 and 1 by the hash of their id, up to `limit` per label.

    The sample does not depend on partitioning. Other labels, labels without a document and empty
    texts are excluded. Rows are deduplicated, and an id with both labels gets the larger one.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = select_keyed_texts(docs)
    id_hash = F.xxhash64("doc_id")
    with Workspace(docs.sparkSession, "sample") as workspace:
        doc_labels = workspace.step(doc_labels.join(texts, "doc_id", "left_semi"))
        label_counts = dict(doc_labels.groupBy("label").count().collect())
        negatives, positives = (
            doc_labels.filter(F.col("label") == value)
            .orderBy(id_hash)
            .limit(limit.documents)
            for value in (0, 1)
        )
        sampled = workspace.step(
            texts.join(F.broadcast(negatives.union(positives)), "doc_id").distinct()
        )
        table = _limit_by_bytes(
            sampled.withColumn("lot", id_hash), limit.text_bytes
        ).toArrow()

    table = table.sort_by(
        [(name, "ascending") for name in ("label", "lot", "text_hash")]
    )
    targets = table["label"].to_numpy()
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])[targets]
        / np.bincount(targets)[targets]
    )
    return TrainingSample(table["text"].combine_chunks(), targets, weights)


def _limit_by_bytes(sampled: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each label's texts in id hash (`lot`) order while their total fits in `max_bytes`."""
    size = F.octet_length("text")
    sampled = sampled.filter(size.between(1, max_bytes))
    bytes_used, hash_cutoffs = Counter(), {}
    for label, id_hash, num_bytes in sorted(
        sampled.groupBy("label", "lot").agg(F.sum(size)).collect()
    ):
        bytes_used[label] += num_bytes
        if bytes_used[label] <= max_bytes:
            hash_cutoffs[label] = id_hash
    return sampled.filter(
        F.col("lot")
        <= F.lit([hash_cutoffs.get(0), hash_cutoffs.get(1)])[F.col("label")]
    )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` returns the loss and its gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_inverse_hessian_times(gradient, history)
        while True:
            if -(gradient @ step) <= 1e-7 * max(1.0, abs(loss)):
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    lower_bounds: np.ndarray,
    num_steps: int,
) -> np.ndarray:
    """Run Adam, clipping each parameter to its lower bound after every step."""
    params, (first_moment, second_moment) = initial_params, np.zeros(
        (2, len(initial_params))
    )
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = _DRIFT_DECAY * first_moment + (1 - _DRIFT_DECAY) * gradient
        second_moment = (
            _SPREAD_DECAY * second_moment + (1 - _SPREAD_DECAY) * gradient**2
        )
        scale = np.sqrt(second_moment / (1 - _SPREAD_DECAY**step)) + _DAMPING
        params = np.maximum(
            params - _PACE * first_moment / (1 - _DRIFT_DECAY**step) / scale,
            lower_bounds,
        )
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
