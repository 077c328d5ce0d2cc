"""A language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from nightload.llm.arrays import sizes_to_offsets
from nightload.llm.ngrams import START, NGrams

# The empty-history state. It has an arc for every token, so backoff always terminates there.
ROOT = 0
# Maximum number of tokens scored per lane (a chunk of text processed in lockstep with the others).
LANE_TOKENS = 512


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram model with one state per history and one arc per n-gram seen in training.

    An arc leads from the n-gram's history to the longest history that is a suffix of the n-gram. A
    state with no arc for a token follows its failure arc, which drops the history's oldest token.
    Weights are log10.

    Attributes:
        labels: Sorted arc keys, with the state in the high 32 bits and the token in the low 32.
        memory: The number of tokens in the longest history.
    """

    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray
    memory: int

    @classmethod
    def build(
        cls,
        levels: Sequence[NGrams],
        probabilities: Sequence[np.ndarray],
        reserves: Sequence[np.ndarray],
    ) -> "BackoffAutomaton":
        """Build the states and arcs from n-grams of every order, starting with unigrams.

        Args:
            probabilities: Each n-gram's smoothed probability, or 0 for a higher-order n-gram not
                seen in training.
            reserves: Backoff weights for all but the highest order: the probability mass that each
                n-gram, as a history, reserves for the shorter history.
        """
        # State ids are assigned consecutively, in order of history length.
        state_offsets = sizes_to_offsets(
            [1, *(len(ngrams.token) for ngrams in levels[:-1])]
        )
        labels = []
        weights = []
        targets = []
        failure_targets = [[ROOT]]
        for history_length, (ngrams, level_probs) in enumerate(
            zip(levels, probabilities)
        ):
            seen = np.flatnonzero(level_probs)
            suffix_states = state_offsets[history_length] + ngrams.suffix
            labels.append(
                (state_offsets[history_length] + ngrams.history[seen]) << 32
                | ngrams.token[seen]
            )
            weights.append(np.log10(level_probs[seen]))
            if ngrams is levels[-1]:
                targets.append(suffix_states[seen])
            else:
                targets.append(state_offsets[history_length + 1] + seen)
                failure_targets.append(suffix_states)
        arcs = map(np.concatenate, (labels, weights, targets))
        failure_weights = np.log10(np.concatenate([[1.0], *reserves]))
        return cls(
            *arcs, failure_weights, np.concatenate(failure_targets), len(levels) - 1
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated weights."""
        states, path_weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current_states = states[pending]
            keys = current_states << 32 | tokens[pending]
            arcs = np.minimum(np.searchsorted(self.labels, keys), len(self.labels) - 1)
            found = self.labels[arcs] == keys
            path_weights[pending] += np.where(
                found, self.weights[arcs], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                found, self.targets[arcs], self.failure_targets[current_states]
            )
            pending = pending[~found]
        return states, path_weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of every token in concatenated texts, with 0 for each ``START``.

        Texts are processed left to right in parallel lanes, each with its own state. A long text is
        split across several lanes. This does not affect the result, because each lane first replays
        the preceding ``memory`` tokens to recover the previous lane's final state.
        """
        text_starts = np.flatnonzero(tokens == START)
        text_ends = np.append(text_starts[1:], len(tokens))
        lane_counts = -((text_starts + 1 - text_ends) // LANE_TOKENS)
        text_indices = np.repeat(np.arange(len(text_starts)), lane_counts)
        lane_indices = (
            np.arange(len(text_indices)) - sizes_to_offsets(lane_counts)[text_indices]
        )
        lane_starts = text_starts[text_indices] + 1 + lane_indices * LANE_TOKENS
        lane_lengths = np.minimum(text_ends[text_indices] - lane_starts, LANE_TOKENS)
        longest_first = np.argsort(-lane_lengths)
        text_indices = text_indices[longest_first]
        lane_starts = lane_starts[longest_first]

        states = np.full(len(lane_starts), ROOT)
        weights = np.zeros(len(tokens))
        for lookback in range(self.memory, 0, -1):
            states, _ = self.step(
                states,
                tokens[np.maximum(lane_starts - lookback, text_starts[text_indices])],
            )
        for offset in range(lane_lengths.max(initial=0)):
            positions = lane_starts[: np.count_nonzero(lane_lengths > offset)] + offset
            states, weights[positions] = self.step(
                states[: len(positions)], tokens[positions]
            )
        return weights
