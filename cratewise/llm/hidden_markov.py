"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched: each time step is one matrix multiplication over all active sequences.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cratewise.llm.ragged import lengths_to_offsets, lengths_to_segment_ids, spans


class ExpectedCounts(NamedTuple):
    """Flattened expected counts for every parameter, and the total log10 likelihood of the sequences."""

    counts: np.ndarray
    log10_likelihood: float


class HiddenMarkov(NamedTuple):
    """HMM probabilities or expected counts, indexed by [state], [state, next state] and [symbol, state]."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths, without underflow at any length.

        Only the latest forward probabilities are kept in memory, so many sequences can be batched with the longest.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[longest_first]
        active_counts = _count_active_sequences(lengths)
        totals = np.zeros(len(lengths))
        ones = np.ones_like(self.initial)
        predicted = self.initial[None]
        for step, n_active in enumerate(active_counts.tolist()):
            alpha = self.emissions.take(symbols[step:].take(starts[:n_active]), axis=0)
            alpha *= predicted[:n_active]
            scales = alpha.dot(ones)
            totals[:n_active] += np.log10(scales)
            alpha /= scales[:, None]
            predicted = alpha.dot(self.transitions)
        return totals[np.argsort(longest_first)]

    def expectation(self, symbols: np.ndarray, lengths: np.ndarray) -> ExpectedCounts:
        """Run the Baum-Welch E-step on non-empty sequences."""
        packed, offsets = _pack_sequences(symbols, lengths)
        emission_probs = self.emissions.take(packed, axis=0)
        posteriors = emission_probs.copy()
        scales = self._forward(posteriors, offsets)
        emission_probs /= scales[:, None]
        transition_sums = np.zeros(self.transitions.shape)
        transitions_t = np.ascontiguousarray(self.transitions.T)
        for step in range(len(offsets) - 2, 0, -1):
            weighted_beta = emission_probs[offsets[step] : offsets[step + 1]]
            prev_step = slice(offsets[step - 1], offsets[step - 1] + len(weighted_beta))
            transition_sums += posteriors[prev_step].T @ weighted_beta
            beta = weighted_beta @ transitions_t
            posteriors[prev_step] *= beta
            emission_probs[prev_step] *= beta
        emission_counts = np.column_stack(
            [np.bincount(packed, gamma, len(self.emissions)) for gamma in posteriors.T]
        )
        counts = [
            posteriors[: offsets[1]].sum(axis=0),
            (transition_sums * self.transitions).ravel(),
            emission_counts.ravel(),
        ]
        return ExpectedCounts(np.concatenate(counts), np.log10(scales).sum(dtype=float))

    def reestimated(self, counts: np.ndarray, prior: np.ndarray) -> "HiddenMarkov":
        """Run the M-step on aggregated expected ``counts``, adding ``prior`` pseudocounts for each symbol."""
        n_states = len(self.initial)
        initial, transitions, emissions = np.split(
            counts.reshape(-1, n_states), [1, 1 + n_states]
        )
        initial = initial[0] + 1
        transitions = transitions + 1 / n_states
        emissions = emissions + prior[:, None]
        return HiddenMarkov(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1)[:, None],
            emissions / emissions.sum(axis=0),
        )

    def _forward(self, probs: np.ndarray, offsets: list[int]) -> np.ndarray:
        """Convert emission probabilities to scaled forward probabilities in place and return the scale factors."""
        scales = np.empty(len(probs), probs.dtype)
        ones = np.ones_like(self.initial)
        predicted = self.initial[None]
        for start, end in pairwise(offsets):
            alpha = probs[start:end]
            alpha *= predicted[: end - start]
            scales[start:end] = total = alpha @ ones
            alpha /= total[:, None]
            predicted = alpha @ self.transitions
        return scales


def init_random_model(
    n_states: int, frequencies: np.ndarray, seed: int
) -> HiddenMarkov:
    """Initialise a model for training, with emissions randomly perturbed from ``frequencies``.

    States form groups of three with low transition probabilities between groups. This lets a group
    model a language or topic, and its states model positions within a phrase.
    """
    rng = np.random.default_rng(seed)
    emissions = frequencies[:, None] * rng.lognormal(size=(len(frequencies), n_states))
    group_ids = np.arange(n_states) // 3
    transitions = np.where(group_ids[:, None] == group_ids, 1, 0.01) * rng.lognormal(
        size=(n_states, n_states)
    )
    transitions /= transitions.sum(axis=1)[:, None]
    return HiddenMarkov(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def _count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    """Count the sequences that have a symbol at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the symbols in time-major order, longest sequence first, and the offsets of the time steps."""
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = _count_active_sequences(lengths)
    indices = starts[
        spans(np.zeros_like(active_counts), active_counts)
    ] + lengths_to_segment_ids(active_counts)
    return symbols[indices].astype(np.intp), lengths_to_offsets(active_counts).tolist()
