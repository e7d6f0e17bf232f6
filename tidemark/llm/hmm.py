"""A hidden Markov model with forward and backward passes vectorized over many sequences.

Sequences are split into chunks that are processed in parallel, one time step at a time. The chunks
of a long sequence are combined through their transfer matrices, so chunking does not affect results.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidemark.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    parent_indices,
    concat_ranges,
)

PIECE_LENGTH = 1024
# Large enough to amortize NumPy call overhead, while each step still fits in the CPU cache.
_BATCH_SYMBOLS = 1 << 21
_SYMBOLS_PER_COUNT = 1 << 13


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM where ``transitions[i, j]`` is P(state j | i) and ``emissions[i, s]`` is P(s | i).

    Input sequences are concatenated, delimited by ``bounds``, and must be non-empty.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        results = []
        for batch in _iter_batches(symbols, bounds):
            entry_probs = self._entries(
                batch, self._transfers(batch, np.sort(batch.earlier))
            )
            alpha = np.empty_like(entry_probs)
            scales = self._forward(
                batch, entry_probs, [alpha[:width] for _, width in batch.steps]
            )
            log_probs = np.log10(alpha.sum(axis=1))
            for scale in scales.values():
                log_probs[: len(scale)] += np.log10(scale[:, 0])
            results.append(
                np.add.reduceat(log_probs[batch.lane_of_piece], batch.first_pieces)
            )
        log_emission_scales = np.add.reduceat(
            np.log10(self._peaks).take(symbols[: bounds[-1]]), bounds[:-1]
        )
        return np.concatenate(results) + log_emission_scales

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return Baum-Welch counts, one row per state: starts, then transitions, then emissions."""
        n_states, n_symbols = self.emissions.shape
        counts = np.zeros((n_states, 1 + n_states + n_symbols))
        for batch in _iter_batches(symbols, bounds):
            self._count(batch, *split_counts(counts))
        return counts

    def astype(self, dtype: type) -> HiddenMarkovModel:
        """Return a copy of the model with its parameters cast to ``dtype``."""
        tables = (self.initial, self.transitions, self.emissions)
        return HiddenMarkovModel(*(table.astype(dtype) for table in tables))

    @cached_property
    def _peaks(self) -> np.ndarray:
        """Each symbol's maximum emission probability across states."""
        return self.emissions.max(axis=0, initial=np.finfo(self.emissions.dtype).tiny)

    @cached_property
    def _emitters(self) -> np.ndarray:
        """The emission matrix with one row per symbol, each divided by its maximum."""
        return (self.emissions / self._peaks).T.copy()

    @cached_property
    def _interval(self) -> int:
        """Steps between rescalings, so worst-case symbols use at most half the exponent range."""
        tiny = np.finfo(self.emissions.dtype).tiny
        worst_decay = np.clip((self._emitters @ self.transitions.T).min(), tiny, 0.5)
        return max(1, int(np.log(tiny) / np.log(worst_decay) / 2))

    @cached_property
    def _ones(self) -> np.ndarray:
        """An all-ones matrix. Multiplying by it broadcasts row sums faster than a reduction."""
        return np.ones_like(self.transitions)

    def _count(
        self,
        batch: _PackedSequences,
        starts: np.ndarray,
        transitions: np.ndarray,
        emissions: np.ndarray,
    ) -> None:
        transfers = self._transfers(batch, np.union1d(batch.earlier, batch.later))
        states = np.empty((len(batch.symbols), len(self.initial)), self.emissions.dtype)
        by_step = [states[step] for step, _ in batch.steps]
        scales = self._forward(batch, self._entries(batch, transfers), by_step)
        transitions += self._backward(
            batch, states, scales, self._exits(batch, transfers)
        )
        starts += states[batch.lane_of_piece[batch.first_pieces]].sum(0, np.float64)
        # View the weights as complex numbers to accumulate two states at once.
        view_dtype = np.float64 if len(self.initial) % 2 else np.complex128
        sums = np.zeros(self._emitters.shape)
        for offset in range(0, len(states), _SYMBOLS_PER_COUNT):
            block = slice(offset, offset + _SYMBOLS_PER_COUNT)
            for column, weights in enumerate(
                states[block].astype(np.float64).view(view_dtype).T
            ):
                np.add.at(
                    sums.view(view_dtype)[:, column], batch.symbols[block], weights
                )
        emissions += sums.T

    def _forward(
        self,
        batch: _PackedSequences,
        entry_probs: np.ndarray,
        outputs: list[np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Write forward probabilities to ``outputs`` and return each rescaled step's divisors."""
        predicted, scales = entry_probs, {}
        for t, ((step, width), alpha) in enumerate(
            zip(batch.steps, outputs, strict=True)
        ):
            np.multiply(
                self._emitters.take(batch.symbols[step], axis=0),
                predicted[:width],
                alpha,
            )
            if t % self._interval == 0:
                scales[t] = alpha @ self._ones
                alpha /= scales[t]
            predicted = alpha @ self.transitions
        return scales

    def _backward(
        self,
        batch: _PackedSequences,
        states: np.ndarray,
        scales: dict[int, np.ndarray],
        exit_probs: np.ndarray,
    ) -> np.ndarray:
        """Convert ``states`` to posteriors in place and return the expected transition counts."""
        transposed = self.transitions.T.copy()
        last_alpha = states[batch.last_places]
        exit_probs = exit_probs / ((exit_probs @ transposed * last_alpha) @ self._ones)
        pair_weights = (last_alpha[batch.earlier].T @ exit_probs[batch.earlier]).astype(
            np.float64
        )
        beta = exit_probs @ transposed
        for t in range(len(batch.steps) - 1, 0, -1):
            (prev_step, _), (step, width) = batch.steps[t - 1 : t + 1]
            active_beta = beta[:width]
            posterior = states[step]
            posterior *= active_beta
            weighted_beta = self._emitters.take(batch.symbols[step], axis=0)
            weighted_beta *= active_beta
            if t in scales:
                weighted_beta /= scales[t]
            pair_weights += states[prev_step][:width].T @ weighted_beta
            np.matmul(weighted_beta, transposed, active_beta)
        states[: len(beta)] *= beta
        return self.transitions * pair_weights

    def _entries(
        self, batch: _PackedSequences, transfers: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Return the state distribution at the start of each lane's chunk."""
        entry_probs = np.tile(self.initial, (len(batch.lane_of_piece), 1))
        for prev_lane, next_lane in zip(batch.earlier, batch.later, strict=True):
            weights = entry_probs[prev_lane] @ transfers[prev_lane]
            entry_probs[next_lane] = weights / weights.sum()
        return entry_probs

    def _exits(
        self, batch: _PackedSequences, transfers: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Return, per lane, the scaled likelihood of all later chunks given their entry state."""
        exit_probs = np.ones(
            (len(batch.lane_of_piece), len(self.initial)), self.emissions.dtype
        )
        for prev_lane, next_lane in zip(
            batch.earlier[::-1], batch.later[::-1], strict=True
        ):
            likelihood = transfers[next_lane] @ exit_probs[next_lane]
            exit_probs[prev_lane] = likelihood / likelihood.sum()
        return exit_probs

    def _transfers(
        self, batch: _PackedSequences, lanes: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return the scaled state-to-state transfer matrix of the chunk in each given lane."""
        identity = np.eye(len(self.initial), dtype=self.emissions.dtype)
        products = np.repeat(identity[:, None], len(lanes), axis=1)
        widths = np.searchsorted(lanes, [width for _, width in batch.steps])
        for t, width in enumerate(widths[widths > 0].tolist()):
            active, (step, _) = products[:, :width], batch.steps[t]
            joint = active * self._emitters.take(
                batch.symbols[step].take(lanes[:width]), axis=0
            )
            if t % self._interval == 0:
                joint /= np.add.reduce(joint, 0) @ self._ones
            np.matmul(joint, self.transitions, active)
        return dict(zip(lanes.tolist(), products.swapaxes(0, 1), strict=True))


def split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split `HiddenMarkovModel.expected_counts` into start, transition and emission views."""
    return counts[:, 0], counts[:, 1 : 1 + len(counts)], counts[:, 1 + len(counts) :]


class _PackedSequences:
    """Chunks packed in time-major order, longest first. A step has one symbol per active chunk.

    A *lane* is a chunk's index after sorting. Lane ``later[i]`` continues lane ``earlier[i]``.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        n_chunks = -(-np.diff(bounds) // PIECE_LENGTH)
        sequence_ids = parent_indices(lengths_to_offsets(n_chunks))
        offsets = PIECE_LENGTH * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        lengths = np.minimum(np.diff(bounds)[sequence_ids] - offsets, PIECE_LENGTH)
        order = np.argsort(-lengths, kind="stable")
        successors = np.flatnonzero(offsets)
        self.first_pieces = np.flatnonzero(offsets == 0)
        self.lane_of_piece = np.argsort(order)
        self.earlier, self.later = (
            self.lane_of_piece[successors - 1],
            self.lane_of_piece[successors],
        )

        starts = (bounds[sequence_ids] + offsets)[order]
        widths = (len(order) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
        by_step = [symbols[t:].take(starts[:width]) for t, width in enumerate(widths)]
        self.symbols = np.concatenate(by_step, dtype=np.intp)
        step_offsets = lengths_to_offsets(widths)
        self.last_places = step_offsets[lengths[order] - 1] + np.arange(len(order))
        spans = itertools.pairwise(step_offsets.tolist())
        self.steps = [(slice(start, end), end - start) for start, end in spans]


def _iter_batches(
    symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[_PackedSequences]:
    for start, end in split_by_weight(np.diff(bounds), _BATCH_SYMBOLS):
        offsets = bounds[start : end + 1]
        yield _PackedSequences(symbols[offsets[0] : offsets[-1]], offsets - offsets[0])
