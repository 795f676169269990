"""A hidden Markov model over symbol sequences, trained with distributed Baum-Welch.

Each sequence is a non-empty binary value of 16-bit symbols. Tasks run the scaled forward-backward
recursions (Rabiner, 1989) one time step at a time, vectorised over all sequences in a batch. This
is fastest when adjacent rows have similar lengths. Spark sums the expected counts, so only one
model-sized result is collected per iteration.

A sequence much longer than the rest would not benefit from vectorisation, so it is split into
segments that are processed together. Each segment's transfer matrix propagates the exact
probabilities across segment boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.workers import get_bytes_and_offsets

SYMBOL_DTYPE = np.dtype("<u2")
PIECE_SYMBOLS = 1024
# With fewer active sequences than this, a time step costs more in overhead than in arithmetic.
_MIN_PACKED_SEGMENTS = 32


class Hmm(NamedTuple):
    """Probabilities or counts: `start[state]`, `transition[from, to]`, `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _PackedSegments:
    """Segments packed in time-major order, longest first, so that each time step is one slice."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = np.concatenate([[0], np.cumsum(active_counts)])
        self.pieces = np.argsort(-lengths, kind="stable")
        self.of_piece = np.argsort(self.pieces)
        positions = np.arange(len(symbols)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        self.places = step_offsets[positions] + np.repeat(self.of_piece, lengths)
        self.steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols


class _Batch:
    """Sequences packed as segments in `lanes`, with the boundary conditions of each segment.

    `predicted` is the distribution of a segment's first state given all preceding symbols. For
    segments flagged as `continued`, `future` is proportional to the probability of all subsequent
    symbols given each next state.
    """

    def __init__(self, model: Hmm, sequences: pa.Array):
        data, offsets = get_bytes_and_offsets(sequences)
        symbols, offsets = data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize
        self.starts = offsets[:-1]
        lengths = np.diff(offsets)
        split_threshold = np.sort(lengths)[:-_MIN_PACKED_SEGMENTS].max(
            initial=PIECE_SYMBOLS
        )
        split_points = (
            np.arange(*offsets[i : i + 2], PIECE_SYMBOLS)
            for i in np.flatnonzero(lengths > split_threshold)
        )
        self.bounds = np.unique(np.concatenate([offsets, *split_points]))
        sizes = np.diff(self.bounds)
        self.lanes = _PackedSegments(symbols, sizes)
        self.continued = ~np.isin(self.bounds[1:], offsets)

        is_split = self.continued | np.roll(self.continued, 1)
        matrices = _transfer_matrices(
            model, _PackedSegments(symbols[np.repeat(is_split, sizes)], sizes[is_split])
        )
        matrix_by_segment = dict(zip(np.flatnonzero(is_split), matrices, strict=True))
        self.predicted = np.tile(model.start, (len(sizes), 1))
        self.future = np.ones_like(self.predicted)
        for i in np.flatnonzero(self.continued):
            self.predicted[i + 1] = _normalise_weights(
                self.predicted[i] @ matrix_by_segment[i]
            )
        for i in np.flatnonzero(self.continued)[::-1]:
            self.future[i] = _normalise_weights(
                matrix_by_segment[i + 1] @ self.future[i + 1]
            )


def log10_likelihoods(model: Hmm, sequences: pa.Array) -> np.ndarray:
    """Compute the exact log10 likelihood of each sequence, marginalised over all state paths."""
    batch = _Batch(model, sequences)
    _, scales = _forward(model, batch)
    return np.add.reduceat(np.log10(scales.ravel())[batch.lanes.places], batch.starts)


def expected_counts(model: Hmm, sequences: pa.Array) -> Hmm:
    """Compute the expected start, transition and emission counts given the sequences (E-step)."""
    batch = _Batch(model, sequences)
    packed, (posterior, scales) = batch.lanes, _forward(model, batch)
    end_forward = posterior[packed.places[batch.bounds[1:] - 1]]
    scaled_future = batch.future / (end_forward @ model.transition * batch.future).sum(
        axis=1, keepdims=True
    )
    transition_weights = end_forward[batch.continued].T @ scaled_future[batch.continued]
    backward = scaled_future[packed.pieces] @ model.transition.T
    next_weights = posterior[:0]
    for step in reversed(packed.steps):
        current = posterior[step]
        transition_weights += current[: len(next_weights)].T @ next_weights
        np.matmul(next_weights, model.transition.T, out=backward[: len(next_weights)])
        current *= backward[: len(current)]
        next_weights = model.emission.take(packed.symbols[step], axis=0) / scales[step]
        next_weights *= backward[: len(current)]
    emission_counts = [
        np.bincount(packed.symbols, state_probs, len(model.emission))
        for state_probs in posterior.T
    ]
    start_counts = posterior[packed.places[batch.starts]].sum(axis=0)
    return Hmm(
        start_counts,
        transition_weights * model.transition,
        np.column_stack(emission_counts),
    )


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    iterations: int,
    seed: int = 0,
) -> Hmm:
    """Train an HMM on all rows of a single-column DataFrame of sequences.

    `frequencies` holds the overall symbol counts, which must be positive. Emissions are initialised
    as random perturbations of that distribution, and initial transitions favour self-transitions.
    Emissions are smoothed towards the same distribution, so no sequence has zero probability.
    """
    background = (frequencies / frequencies.sum())[:, None]
    initial_emission = background * np.random.default_rng(seed).lognormal(
        size=(len(background), num_states)
    )
    model = _normalise_hmm(
        np.ones(num_states), np.eye(num_states) + 0.1 / num_states, initial_emission
    )
    for _ in range(iterations):
        counts = _corpus_expected_counts(model, sequences)
        model = _normalise_hmm(
            counts.start + 1, counts.transition + 1, counts.emission + background
        )
    return model


def _forward(model: Hmm, batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
    """Run the scaled forward pass.

    Returns, per symbol, the filtered state distribution and the scaling factor, which is the
    symbol's probability given the preceding symbols.
    """
    forward = model.emission.take(batch.lanes.symbols, axis=0)
    scales = np.empty((len(forward), 1))
    ones = np.ones((len(model.start), 1))
    predicted = batch.predicted[batch.lanes.pieces]
    for step in batch.lanes.steps:
        current = forward[step]
        current *= predicted[: len(current)]
        current /= np.matmul(current, ones, out=scales[step])
        predicted = current @ model.transition
    return forward, scales


def _transfer_matrices(model: Hmm, packed: _PackedSegments) -> np.ndarray:
    """Compute each segment's transfer matrix, up to a scaling factor.

    Entry `[i, j]` is the probability of emitting the segment from state `i` and reaching state `j`.
    """
    matrices = np.tile(np.eye(len(model.start)), (len(packed.pieces), 1, 1))
    for step in packed.steps:
        emission_probs = model.emission.take(packed.symbols[step], axis=0)[:, None, :]
        updated = (matrices[: len(emission_probs)] * emission_probs) @ model.transition
        matrices[: len(emission_probs)] = _normalise_weights(updated, axis=(1, 2))
    return matrices[packed.of_piece]


def _corpus_expected_counts(model: Hmm, sequences: DataFrame) -> Hmm:
    num_states = len(model.start)
    shape = (1 + num_states + len(model.emission), num_states)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += np.vstack(expected_counts(model, batch.column(0)))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "expected": total.ravel()[nonzero_indices]}
        )

    partial_counts = sequences.mapInArrow(count_partition, "cell long, expected double")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    return Hmm(counts[0], counts[1 : 1 + num_states], counts[1 + num_states :])


def _normalise_hmm(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray
) -> Hmm:
    return Hmm(
        _normalise_weights(start),
        _normalise_weights(transition, axis=1),
        _normalise_weights(emission),
    )


def _normalise_weights(
    weights: np.ndarray, axis: int | tuple[int, ...] = 0
) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
