"""An SVM with the gap-weighted subsequence kernel of Lodhi et al. (2002), using the Nystroem approximation.

Two strings are similar if they share subsequences of three symbols, and each skipped symbol decays the weight of
an occurrence. The SVM is fitted in the span of a few landmark strings. Its decision function is then a weighted
sum of kernel values against the landmarks, which reduces to one weight per subsequence, so the cost of scoring
a string is independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    sequence_indices,
    concat_ranges,
    run_bounds,
)
from tillhouse.llm.words import remaining_lengths

SYMBOL_BITS = 7
NUM_SUBSEQUENCES = 2 ** (3 * SYMBOL_BITS)

DECAY = 0.6

# Maximum total number of symbols skipped within one occurrence.
MAX_SKIPPED = 3

NEWTON_STEPS = 20
STRING_BATCH_SIZE = 2_500


@dataclass(frozen=True)
class SubsequenceFeatures:
    """A sparse COO matrix with one L2-normalized row per string and one column per subsequence, sorted by row."""

    rows: np.ndarray
    subsequences: np.ndarray
    values: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class Strings:
    """A ragged array of strings, where string ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``.

    Each string must have at least three symbols, all less than ``2 ** SYMBOL_BITS``.
    """

    symbols: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> "Strings":
        """Return the strings at ``indices``."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Strings(
            self.symbols[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def followed_by(self, other: "Strings") -> "Strings":
        """Return a new array with the strings of ``other`` appended."""
        bounds = np.concatenate([self.bounds, self.bounds[-1] + other.bounds[1:]])
        return Strings(np.concatenate([self.symbols, other.symbols]), bounds)

    def in_parts(self) -> Iterator[tuple[int, "Strings"]]:
        """Yield (start index, batch) pairs, with up to ``STRING_BATCH_SIZE`` strings per batch."""
        for start in range(0, len(self), STRING_BATCH_SIZE):
            yield start, self.take(
                np.arange(start, min(start + STRING_BATCH_SIZE, len(self)))
            )

    def occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each gap pattern, the code and weight of the subsequence starting at each position.

        Subsequences that extend past the end of a string have weight 0.
        """
        size = len(self.symbols)
        remaining = remaining_lengths(self.bounds)
        third = np.pad(self.symbols, (0, MAX_SKIPPED + 2)).astype(np.intp)
        first = third[:size] << 2 * SYMBOL_BITS
        second = third << SYMBOL_BITS
        for end_offset in range(2, MAX_SKIPPED + 3):
            outer_codes = first | third[end_offset : end_offset + size]
            weights = (remaining > end_offset) * np.float32(DECAY ** (end_offset - 2))
            for mid_offset in range(1, end_offset):
                yield outer_codes | second[mid_offset : mid_offset + size], weights

    def features(self) -> SubsequenceFeatures:
        """Map the strings into the feature space where the dot product equals the normalized kernel."""
        row_offsets = sequence_indices(np.diff(self.bounds)) * NUM_SUBSEQUENCES
        entries = [
            ((row_offsets + codes)[weights > 0], weights[weights > 0])
            for codes, weights in self.occurrences()
        ]
        flat_indices, weights = map(np.concatenate, zip(*entries))
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        rows = flat_indices // NUM_SUBSEQUENCES
        values = np.bincount(inverse, weights)
        norms = np.sqrt(np.bincount(rows, values**2, len(self)))
        return SubsequenceFeatures(
            rows, flat_indices % NUM_SUBSEQUENCES, values / norms[rows], norms
        )

    def least_norms(self) -> np.ndarray:
        """Return a lower bound on each string's norm by assuming that no subsequence occurs twice."""
        lengths = np.diff(self.bounds)
        counts = (
            (skipped + 1) * np.maximum(lengths - 2 - skipped, 0)
            for skipped in range(MAX_SKIPPED + 1)
        )
        return np.sqrt(
            sum(count * DECAY ** (2 * skipped) for skipped, count in enumerate(counts))
        )


def kernel_matrix(strings: Strings, landmarks: SubsequenceFeatures) -> np.ndarray:
    """Compute the normalized kernel between every string and every landmark."""
    vocabulary, columns = np.unique(landmarks.subsequences, return_inverse=True)
    dense = np.zeros((len(vocabulary) + 1, len(landmarks.norms)), np.float32)
    dense[columns, landmarks.rows] = landmarks.values
    code_to_index = np.full(NUM_SUBSEQUENCES, len(vocabulary), np.int32)
    code_to_index[vocabulary] = np.arange(len(vocabulary))

    matrix = np.empty((len(strings), len(landmarks.norms)), np.float32)
    for batch_start, batch in strings.in_parts():
        features = batch.features()
        indices = code_to_index[features.subsequences]
        values = features.values.astype(np.float32)
        for row, (start, end) in enumerate(
            pairwise(run_bounds(features.rows)), start=batch_start
        ):
            matrix[row] = values[start:end] @ dense[indices[start:end]]
    return matrix


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM, storing the weighted sum of landmarks as ``weights`` over ``subsequences``, plus a ``bias``."""

    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        strings: Strings,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Strings,
    ) -> "KernelMachine":
        """Fit the SVM by minimizing the sample-weighted squared hinge loss. ``labels`` must be 1 or -1."""
        basis = landmarks.features()
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel_matrix(landmarks, basis).astype(float)
        )
        independent = eigenvalues > 1e-4
        whitening = eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])
        features = np.ones((len(strings), whitening.shape[1] + 1), np.float32)
        features[:, :-1] = kernel_matrix(strings, basis) @ whitening.astype(np.float32)
        features *= labels[:, None]
        *primal_weights, bias = _solve_primal(
            features, sample_weights.astype(np.float32)
        ).tolist()

        coefficients = whitening @ primal_weights
        subsequences, inverse = np.unique(basis.subsequences, return_inverse=True)
        return cls(
            subsequences,
            np.bincount(inverse, basis.values * coefficients[basis.rows]),
            bias,
        )

    def margins(self, strings: Strings, floor: float) -> np.ndarray:
        """Return decision values clipped below at ``floor``, which avoids computing exact norms for most strings."""
        margins = np.full(len(strings), floor)
        for batch_start, batch in strings.in_parts():
            position_scores = sum(
                self._table.take(codes) * weights
                for codes, weights in batch.occurrences()
            )
            products = np.add.reduceat(position_scores, batch.bounds[:-1]).astype(float)
            candidates = np.flatnonzero(
                np.maximum(products, 0) / batch.least_norms() + self.bias > floor
            )
            margins[batch_start + candidates] = (
                products[candidates] / batch.take(candidates).features().norms
                + self.bias
            )
        return np.maximum(margins, floor)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_table"}

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(NUM_SUBSEQUENCES, np.float32)
        table[self.subsequences] = self.weights
        return table


def _solve_primal(features: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
    """Solve for linear SVM weights using Newton steps on the samples that violate the margin.

    Each row of ``features`` must already be multiplied by its label.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(1 - features @ weights, 0) ** 2
        )

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(NEWTON_STEPS):
        violates_margin = features @ weights < 1
        scaled = features[violates_margin]
        scales = np.sqrt(sample_weights[violates_margin])
        scaled *= scales[:, None]
        step = (
            np.linalg.solve(
                scaled.T @ scaled + np.eye(len(weights)), scales @ scaled
            ).astype(features.dtype)
            - weights
        )
        prev_loss, weights = loss(weights), min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if prev_loss - loss(weights) < 1e-3 * prev_loss:
            break
    return weights
