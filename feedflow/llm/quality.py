"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Based on Lafferty, McCallum and Pereira (ICML 2001). Each line is labelled good or bad, depending on
its own features and on the features and labels of its two neighbours. Forward-backward gives each
line's probability of being good. Document quality is the length-weighted mean of these
probabilities, i.e. the expected fraction of good text.

Training labels are per document, so lines inherit their document's label. Documents are concatenated
in random pairs for training, because a CRF that never sees a label change would learn to ignore the
line features.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedflow.llm.arrays import (
    combine_hashes,
    is_duplicated,
    sizes_to_offsets,
    offsets_to_group_ids,
    prefix_scan,
    concat_ranges,
)
from feedflow.llm.documents import sanitize_text, with_struct_fields
from feedflow.llm.tasks import ColumnBatch, compute_per_text
from feedflow.llm.training import (
    TrainingSample,
    SampleLimit,
    draw_stratified_sample,
    minimize_lbfgs,
)
from feedflow.llm.words import WordBatch, byte_lookup_table

_UPPERCASE_BYTES = byte_lookup_table(string.ascii_uppercase)
_SENTENCE_END_BYTES = byte_lookup_table(".?")
_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    _UPPERCASE_BYTES,
    byte_lookup_table(string.digits),
    byte_lookup_table(_SENTENCE_PUNCTUATION),
    byte_lookup_table(string.punctuation) & ~byte_lookup_table(_SENTENCE_PUNCTUATION),
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

# Probabilities saturate beyond this logit, and clipping to it keeps exp() from overflowing.
_MAX_LOGIT = 100.0

_ROUNDING_DIGITS = 9
_L2_PENALTY = 1.0
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class LineBatch:
    """Features of the non-blank lines in a batch of texts.

    Attributes:
        features: One row per line, excluding neighbour features.
        lengths: Number of characters from each line's first word through its last.
        offsets: Index of each text's first line, followed by the total line count.
    """

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        """Extract line features from a batch of texts."""
        words = WordBatch.as_written(texts)
        data = words.data
        newline_positions = np.flatnonzero(data == ord("\n"))
        word_offsets = np.unique(
            np.searchsorted(words.starts, np.append(0, newline_positions))
        )
        first_words = word_offsets[:-1]
        word_counts = np.diff(word_offsets)
        line_starts = words.starts[first_words]
        line_ends = words.ends[first_words + word_counts - 1]

        def count_bytes_per_line(mask: np.ndarray) -> np.ndarray:
            positions = np.flatnonzero(mask)
            return np.searchsorted(positions, line_ends) - np.searchsorted(
                positions, line_starts
            )

        def word_ratio_per_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, first_words, dtype=np.int64) / word_counts

        lengths = line_ends - line_starts - count_bytes_per_line(data & 0xC0 == 0x80)
        text_word_hashes = combine_hashes(words.hashes, words.texts.view(np.uint64))
        trigram_starts = words.window_starts(3)
        is_repeated_trigram = np.zeros(len(text_word_hashes), bool)
        is_repeated_trigram[trigram_starts] = is_duplicated(
            words.window_hashes(3)[trigram_starts] ^ text_word_hashes[trigram_starts]
        )
        ratios = [
            *(
                count_bytes_per_line(byte_class.take(data)) / lengths
                for byte_class in _BYTE_CLASSES
            ),
            word_ratio_per_line(words.sizes <= _SHORT_WORD_BYTES),
            word_ratio_per_line(words.sizes >= _LONG_WORD_BYTES),
            word_ratio_per_line(np.diff(text_word_hashes, prepend=np.uint64(0)) == 0),
            word_ratio_per_line(is_repeated_trigram),
        ]
        features = [
            *ratios,
            *np.sqrt(ratios),
            np.log(word_counts),
            1 / word_counts,
            np.log(lengths / word_counts),
            _UPPERCASE_BYTES[data[line_starts]],
            _SENTENCE_END_BYTES[data[line_ends - 1]],
            is_duplicated(np.add.reduceat(text_word_hashes, first_words)),
        ]
        return cls(
            np.column_stack(features),
            lengths,
            np.searchsorted(first_words, words.offsets),
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear-chain CRF that scores line and document quality.

    Attributes:
        weights: Coefficients for the log-odds that a line is good, covering the features of the
            current, previous and next lines, followed by the intercept.
        transitions: Log-potentials of the transitions between labels (0 = bad, 1 = good).
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_limit: SampleLimit = SampleLimit(text_bytes=4 << 20),
    ) -> QualityModel:
        """Fit the model on a sample of the labelled documents, capped by `sample_limit`.

        `labels` marks each `doc_id` as 0 (bad) or 1 (good). With no training examples, the model
        gives every line a probability of 0.5.
        """
        return _fit(draw_stratified_sample(docs, labels, label_col, sample_limit))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `quality` (0 to 1) and `line_quality`, the score of each non-blank line.

        Texts with no words, including nulls, score 0. A row's score depends only on its own text.
        """
        schema = "quality double, line_quality array<double>"
        return with_struct_fields(
            docs,
            compute_per_text(
                docs.sparkSession, sanitize_text(), self.score_batch, schema
            ),
        )

    def score_batch(self, texts: pa.Array) -> ColumnBatch:
        """Compute `quality` and `line_quality` for a batch of texts."""
        lines = LineBatch.of(texts)
        logits = _add_neighbour_features(lines.features, lines.offsets) @ self.weights
        # Round so that duplicates score the same: floating-point error depends on batch position.
        line_probs = forward_backward(logits, self.transitions, lines.offsets)[0].round(
            _ROUNDING_DIGITS
        )
        text_indices = offsets_to_group_ids(lines.offsets)
        expected_good_length = np.bincount(
            text_indices, line_probs * lines.lengths, len(texts)
        )
        return {
            "quality": expected_good_length
            / np.maximum(np.bincount(text_indices, lines.lengths, len(texts)), 1),
            "line_quality": pa.ListArray.from_arrays(lines.offsets, line_probs),
        }


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward on a batch of chains, given per-line logits of label 1 and chain offsets.

    Returns each line's marginal probability of label 1, the expected count of each transition,
    and the sum of the chains' log-partition functions.
    """
    is_first, is_last = _chain_boundary_masks(offsets)
    max_chain_length = max(1, np.diff(offsets).max(initial=0))
    logits = np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT)
    emissions = np.stack([np.ones(len(logits)), np.exp(logits)])
    potentials = np.exp(transitions)

    forward = _forward_messages(emissions, potentials, is_first, max_chain_length)
    backward = _forward_messages(
        emissions[:, ::-1], potentials.T, is_last[::-1], max_chain_length
    )[:, ::-1]
    prev_forward = np.roll(forward, 1, axis=1)
    incoming = np.where(is_first, 1, potentials.T @ prev_forward)
    beliefs = incoming * backward
    normalizers = beliefs.sum(axis=0)
    expected_transitions = potentials * (
        (prev_forward * ~is_first) @ (backward / normalizers).T
    )
    return (
        beliefs[1] / normalizers,
        expected_transitions,
        np.log((incoming * emissions).sum(axis=0)).sum(),
    )


def _forward_messages(
    emissions: np.ndarray,
    potentials: np.ndarray,
    is_first: np.ndarray,
    max_chain_length: int,
) -> np.ndarray:
    """Return each line's label distribution, conditioned on its chain up to and including that line.

    Computed as a prefix product of 2 x 2 matrices. The matrix for a chain's first line has identical
    rows, which resets the product at chain boundaries.
    """

    def normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return product / (product[0, 0] + product[0, 1])

    step_matrices = np.where(is_first, 1, potentials[..., None]) * emissions
    products = prefix_scan(step_matrices, normalized_matmul, max_chain_length)[0]
    return products / products.sum(axis=0)


def _chain_boundary_masks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first and last line of each chain."""
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    return is_boundary[:-1], is_boundary[1:]


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and an intercept column.

    At a chain boundary, the line's own features replace those of the missing neighbour.
    """
    is_first, is_last = _chain_boundary_masks(offsets)
    line_indices = np.arange(len(features))
    neighbours = features[line_indices - ~is_first], features[line_indices + ~is_last]
    return np.column_stack([features, *neighbours, np.ones(len(features))])


def _fit(sample: TrainingSample) -> QualityModel:
    """Maximize the L2-regularized likelihood of the line labels over concatenated document pairs."""
    features, labels, offsets = _build_training_chains(sample)
    design_matrix = _add_neighbour_features(features, offsets)
    if not len(design_matrix):
        return QualityModel(np.zeros(design_matrix.shape[1]), np.zeros((2, 2)))
    center = design_matrix.mean(axis=0)
    scale = design_matrix.std(axis=0) + 0.05
    center[-1], scale[-1] = 0, 1
    design_matrix = (design_matrix - center) / scale
    non_first_lines = np.flatnonzero(~_chain_boundary_masks(offsets)[0])
    observed_transitions = np.bincount(
        2 * labels[non_first_lines - 1] + labels[non_first_lines], minlength=4
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:]
        logits = np.clip(design_matrix @ weights, -_MAX_LOGIT, _MAX_LOGIT)
        line_probs, expected_transitions, log_partition = forward_backward(
            logits, transitions.reshape(2, 2), offsets
        )
        loss = log_partition - logits @ labels - transitions @ observed_transitions
        gradient = np.append(
            (line_probs - labels) @ design_matrix,
            expected_transitions.ravel() - observed_transitions,
        )
        return (
            loss + _L2_PENALTY / 2 * parameters @ parameters,
            gradient + _L2_PENALTY * parameters,
        )

    parameters = minimize_lbfgs(
        objective, np.zeros(design_matrix.shape[1] + 4), _TRAINING_STEPS
    )
    weights = parameters[:-4] / scale
    weights[-1] -= weights @ center
    return QualityModel(weights, parameters[-4:].reshape(2, 2))


def _build_training_chains(
    sample: TrainingSample,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line features, line labels and offsets for chains of two randomly paired documents."""
    batches = [LineBatch.of(texts) for texts in sample.batches()] or [
        LineBatch.of(sample.texts)
    ]
    line_counts = np.concatenate([np.diff(lines.offsets) for lines in batches])
    doc_order = np.random.default_rng(0).permutation(len(line_counts))
    line_indices = concat_ranges(
        sizes_to_offsets(line_counts)[doc_order], line_counts[doc_order]
    )
    features = np.concatenate([lines.features for lines in batches])[line_indices]
    offsets = np.append(
        sizes_to_offsets(line_counts[doc_order])[::2], len(line_indices)
    )
    return (
        features,
        np.repeat(sample.labels[doc_order], line_counts[doc_order]),
        offsets,
    )
