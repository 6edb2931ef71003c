"""Toxicity classification using multiple-instance learning with a noisy-or model.

A document is a bag of sentences, and is toxic if any sentence is (Maron and Lozano-Pérez, 1998):

    P(document) = 1 - product over its sentences of (1 - P(sentence))

Each sentence is scored by logistic regression on its words and their stems. Training uses only
document-level labels, which the noisy-or attributes to the sentences that best explain them. The
model can therefore locate the toxic sentences, and a single insult is not diluted in a long text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm.arrays import combine_hashes
from feedflow.llm.documents import sanitize_text, with_struct_fields
from feedflow.llm.tasks import ColumnBatch, compute_per_text
from feedflow.llm.training import (
    TrainingSample,
    SampleLimit,
    minimize_adam,
    draw_stratified_sample,
    sigmoid,
)
from feedflow.llm.words import WordBatch, byte_lookup_table, to_newline_terminated_bytes

THRESHOLD = 0.3

_FEATURE_BITS = 22
_STEM_BYTES = (4, 5, 6, 7, 8)

_SENTENCE_END_BYTES = byte_lookup_table(".!?")
_WHITESPACE_BYTES = byte_lookup_table(string.whitespace)

# Select features that are overrepresented in toxic documents by this many standard deviations.
_FEATURE_Z_THRESHOLD = 4.0

# Label noise rates: documents labeled toxic with no evidence in their text, and toxic documents
# labeled clean. Without these, the model would attribute mislabeled examples to benign words.
_UNEXPLAINED, _OVERLOOKED = 0.02, 0.01

# Regularization strength for log(1 + weight). Scales with the number of toxic examples, up to a cap.
_PENALTY_PER_EXAMPLE = 0.002
_HIGHEST_PENALTY = 2.0

_INITIAL_BIAS = -5.0
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class ToxicityModel:
    """Models a sentence's log-odds as a bias plus the weights of the features it contains.

    A sentence with no model features scores 0, so length alone never makes a document toxic.
    """

    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        sample_limit: SampleLimit = SampleLimit(),
    ) -> ToxicityModel:
        """Fit on documents labeled 0 or 1 in `labels`, joined on `doc_id` and capped by `sample_limit`.

        If either class is missing, or there are too few examples to select any feature, the model
        classifies nothing as toxic.
        """
        return _fit(draw_stratified_sample(docs, labels, label_col, sample_limit))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a `toxicity` score from 0 to 1 and the `offending` sentences at or above the threshold.

        `offending` is an array of (`sentence`, `score`) structs in text order. A null text or one
        with no words scores 0. Each row is scored independently, using only its text.
        """
        return with_struct_fields(docs, self._judged(docs, threshold))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below the threshold."""
        return docs.filter(self._judged(docs, threshold)["toxicity"] < F.lit(threshold))

    def score_batch(self, texts: pa.Array, threshold: float = THRESHOLD) -> ColumnBatch:
        """Compute the `toxicity` and `offending` columns for a batch of texts."""
        words = WordBatch.normalized(texts)
        sentences = _Sentences.of(words)
        rows, columns = _sentence_feature_pairs(words, sentences, self.features)
        candidates, rows = np.unique(rows, return_inverse=True)
        logits = self.bias + np.bincount(rows, self.weights[columns])
        neg_log_p_clean = np.bincount(
            sentences.texts[candidates], np.logaddexp(0, logits), len(texts)
        )

        # Lowercasing can change a text's length, but not its sentence count.
        scores = sigmoid(logits)
        flagged, scores = candidates[scores >= threshold], scores[scores >= threshold]
        data, _ = to_newline_terminated_bytes(texts)
        byte_offsets = _sentence_offsets(data)
        offending = [
            (
                data[byte_offsets[sentence_idx] : byte_offsets[sentence_idx + 1]]
                .tobytes()
                .strip()
                .decode(),
                score,
            )
            for sentence_idx, score in zip(sentences.numbers[flagged], scores)
        ]
        text_offsets = np.searchsorted(
            sentences.texts[flagged], np.arange(len(texts) + 1)
        )
        return {
            "toxicity": 1 - np.exp(-neg_log_p_clean),
            "offending": [
                offending[begin:end]
                for begin, end in zip(text_offsets, text_offsets[1:])
            ],
        }

    def _judged(self, docs: DataFrame, threshold: float) -> Column:
        return compute_per_text(
            docs.sparkSession,
            sanitize_text(),
            lambda texts: self.score_batch(texts, threshold),
            "toxicity double, offending array<struct<sentence string, score double>>",
        )


@dataclass(frozen=True)
class _Sentences:
    """The sentence index, text index and first word index of each sentence that contains words."""

    numbers: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> _Sentences:
        word_offsets = np.searchsorted(words.starts, _sentence_offsets(words.data))
        indices = np.flatnonzero(np.diff(word_offsets))
        return cls(indices, words.texts[word_offsets[indices]], word_offsets[indices])


def _sentence_offsets(data: np.ndarray) -> np.ndarray:
    """Return sentence byte offsets, splitting at newlines and at whitespace after `.`, `!` or `?`."""
    spaces = np.flatnonzero(_WHITESPACE_BYTES.take(data))
    ends = spaces[
        (data[spaces] == ord("\n")) | _SENTENCE_END_BYTES.take(data[spaces - 1])
    ]
    return np.append(0, ends + 1)


def _word_features(words: WordBatch) -> np.ndarray:
    """Return hashed feature ids: one row for whole words and one per stem length, with 0 for none."""
    features = [words.hashes >> 64 - _FEATURE_BITS]
    prefixes = words.load(words.starts, words.sizes)
    for stem_bytes in _STEM_BYTES:
        stem_features = (
            combine_hashes(prefixes & (1 << 8 * stem_bytes) - 1, stem_bytes)
            >> 64 - _FEATURE_BITS
        )
        features.append(stem_features * (words.sizes >= stem_bytes))
    return np.array(features, np.int32)


def _sentence_feature_pairs(
    words: WordBatch, sentences: _Sentences, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, index into `features`) pairs that occur in the batch."""
    word_features = _word_features(words)
    is_selected = np.zeros(1 << _FEATURE_BITS, bool)
    is_selected[features] = True
    feature_types, word_indices = np.nonzero(is_selected[word_features])
    rows = np.searchsorted(sentences.first_words, word_indices, side="right") - 1
    pairs = np.unique(
        rows << _FEATURE_BITS
        | np.searchsorted(features, word_features[feature_types, word_indices])
    )
    return np.divmod(pairs, 1 << _FEATURE_BITS)


def _fit(sample: TrainingSample) -> ToxicityModel:
    """Maximize the noisy-or likelihood with sparse, non-negative weights.

    Non-negative weights ensure that no word can offset the toxic words in a sentence.
    """
    features = _select_toxic_features(sample)
    if not len(features):
        return ToxicityModel(-np.inf, features, np.zeros(0))
    bag_ids, rows, columns = _build_instances(sample, features)
    # The sample is class-balanced. The square root only partly restores the true class ratio, so
    # rare toxic words still carry enough weight to be learned.
    sample_weights = np.sqrt(sample.weights / sample.weights.min())
    penalty = min(_PENALTY_PER_EXAMPLE * sample.labels.sum(), _HIGHEST_PENALTY)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = params[-1] + np.bincount(rows, params[columns], len(bag_ids))
        softplus = np.logaddexp(0, logits)
        p_clean = (1 - _UNEXPLAINED) * np.exp(
            -np.bincount(bag_ids, softplus, len(sample_weights))
        )
        grad_bags = np.where(
            sample.labels, -p_clean / (1 - p_clean), p_clean / (p_clean + _OVERLOOKED)
        )
        grad_logits = (sample_weights * grad_bags)[bag_ids] * -np.expm1(-softplus)
        grad_weights = np.bincount(columns, grad_logits[rows], len(features))
        return np.append(grad_weights + penalty / (1 + params[:-1]), grad_logits.sum())

    initial_params = np.append(np.zeros(len(features)), _INITIAL_BIAS)
    params = minimize_adam(
        compute_gradient,
        initial_params,
        np.append(np.zeros(len(features)), -np.inf),
        _TRAINING_STEPS,
    )
    nonzero_indices = np.flatnonzero(params[:-1])
    return ToxicityModel(
        float(params[-1]), features[nonzero_indices], params[nonzero_indices]
    )


def _select_toxic_features(sample: TrainingSample) -> np.ndarray:
    """Return the features that are significantly more frequent in toxic documents than in clean ones."""
    doc_counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    labels = iter(sample.labels)
    for texts in sample.batches():
        words = WordBatch.normalized(texts)
        for doc_features in np.split(
            _word_features(words), words.offsets[1:-1], axis=1
        ):
            doc_counts[next(labels), doc_features] += 1
    candidates = 1 + np.flatnonzero(doc_counts[1, 1:])
    clean_counts, toxic_counts = doc_counts[:, candidates]
    toxic_rate = sample.labels.mean() if len(sample.labels) else 0
    excess = toxic_counts - toxic_rate * (clean_counts + toxic_counts)
    return candidates[
        excess
        > _FEATURE_Z_THRESHOLD
        * np.sqrt(toxic_rate * (1 - toxic_rate) * (clean_counts + toxic_counts + 1))
    ]


def _build_instances(
    sample: TrainingSample, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each candidate sentence's document index, and each match's sentence and feature index."""
    batch_results = []
    text_offset = 0
    sentence_offset = 0
    for texts in sample.batches():
        words = WordBatch.normalized(texts)
        sentences = _Sentences.of(words)
        rows, columns = _sentence_feature_pairs(words, sentences, features)
        candidates, rows = np.unique(rows, return_inverse=True)
        batch_results.append(
            (sentences.texts[candidates] + text_offset, rows + sentence_offset, columns)
        )
        text_offset += len(texts)
        sentence_offset += len(candidates)
    return tuple(map(np.concatenate, zip(*batch_results)))
