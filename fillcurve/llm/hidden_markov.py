"""Batched forward-backward and Baum-Welch updates for a hidden Markov model, with the scaling of Rabiner (1989)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from fillcurve.functions.segments import lengths_to_offsets


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]`` probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Self:
        """Create a model with high self-transition probabilities and emissions perturbed from ``frequencies``."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(len(frequencies), n_states)
        )
        transition = 0.98 * np.eye(n_states) + 0.02 / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transition,
            _normalize(frequencies[:, None] * noise, axis=0),
        )

    @property
    def size(self) -> int:
        """The number of parameters, which is also the length of the expected counts vector."""
        return self.start.size + self.transition.size + self.emission.size

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, without underflow on long sequences."""
        order = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(
            symbols, lengths_to_offsets(lengths)[order], lengths[order]
        ):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts as one flat vector (E-step)."""
        order = np.argsort(-lengths)
        steps = list(
            self._forward(symbols, lengths_to_offsets(lengths)[order], lengths[order])
        )
        n_states = len(self.start)
        transition_transposed = self.transition.T.copy()
        transitions = np.zeros_like(self.transition)
        emissions = np.zeros(self.emission.size)
        state_ids = np.tile(np.arange(n_states), len(lengths))
        weighted_beta = np.empty((0, n_states))
        for observed, state_probs, scale in reversed(steps):
            continuing_probs = state_probs[: len(weighted_beta)]
            transitions += continuing_probs.T.dot(weighted_beta)
            beta = weighted_beta.dot(transition_transposed)
            continuing_probs *= beta
            flat_indices = (observed * n_states).repeat(n_states) + state_ids[
                : state_probs.size
            ]
            # An unpickled model has its own copy of the float64 dtype, which makes np.add.at 30x slower without the view.
            np.add.at(emissions, flat_indices, state_probs.ravel().view(np.float64))
            weighted_beta = self.emission.take(observed, axis=0)
            weighted_beta *= _reciprocal_rows(scale, n_states)
            weighted_beta[: len(beta)] *= beta
        return np.concatenate(
            [steps[0][1].sum(axis=0), transitions * self.transition, emissions],
            axis=None,
        )

    def reestimated(
        self, counts: np.ndarray, frequencies: np.ndarray, prior_tokens: float
    ) -> Self:
        """Return the model fitted to ``counts`` (M-step), with emissions smoothed towards the overall frequencies."""
        n_states = len(self.start)
        starts, transitions, emissions = np.split(
            counts.reshape(-1, n_states), [1, 1 + n_states]
        )
        emissions = emissions + prior_tokens * frequencies[:, None]
        return type(self)(
            _normalize(starts[0] + 1, axis=0),
            _normalize(transitions + 1, axis=1),
            _normalize(emissions, axis=0),
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the observed symbols, state probabilities and scaling factors of the active sequences at each step.

        The scaling factor is the probability of the symbol given the preceding ones. Sequences must be sorted by
        descending length, so that the active ones are always a prefix of the batch.
        """
        predicted_probs = np.tile(self.start, (len(starts), 1))
        ones = np.ones(len(self.start))
        symbols = symbols.astype(np.intp)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
        ):
            observed = symbols[step:].take(starts[:n_active])
            state_probs = self.emission.take(observed, axis=0)
            state_probs *= predicted_probs[:n_active]
            scale = state_probs.dot(ones)
            state_probs *= _reciprocal_rows(scale, len(ones))
            predicted_probs = state_probs.dot(self.transition)
            yield observed, state_probs, scale


def _reciprocal_rows(scale: np.ndarray, width: int) -> np.ndarray:
    """Repeat ``1 / scale`` across columns. Multiplying by this is faster than a broadcast division on few columns."""
    return np.reciprocal(scale).repeat(width).reshape(-1, width)


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
