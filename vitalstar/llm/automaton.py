"""In-memory weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT_STATE = 0

_TOKENS_PER_LANE = 128


class Arcs(NamedTuple):
    """Parallel arrays of transitions from ``source`` to ``target`` on ``label`` with ``weight``."""

    source: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray


class BackoffAutomaton:
    """Backoff automaton whose states represent contexts of up to ``memory`` tokens.

    Weights are log-probabilities. If a state has no arc for a label, the lookup follows its failure
    arc to a shorter context and retries. The root must have an arc for every label, and the whole
    automaton must fit in a single task.
    """

    def __init__(
        self,
        arcs: Arcs,
        failure_target: np.ndarray,
        failure_weight: np.ndarray,
        memory: int,
    ) -> None:
        self._arcs = arcs
        self._index = pd.Index(self._key(arcs.source, arcs.label))
        self._failure_target = failure_target
        self._failure_weight = failure_weight
        self._memory = memory

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal from the root.

        The input is split into lanes that are processed in vectorised steps. A state depends only
        on the last ``memory`` labels, so each lane recovers its initial state by first replaying
        that many preceding labels.
        """
        lane_starts = np.arange(0, len(labels), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty(len(labels))
        for offset in range(-self._memory, min(_TOKENS_PER_LANE, len(labels))):
            positions = lane_starts + offset
            active = np.flatnonzero((positions >= 0) & (positions < len(labels)))
            states[active], step_weights = self._step(
                states[active], labels[positions[active]]
            )
            if offset >= 0:
                weights[positions[active]] = step_weights
        return weights

    def _step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        backoff_weights = np.zeros(len(states))
        arc_ids = self._index.get_indexer(self._key(states, labels))
        while len(missing := np.flatnonzero(arc_ids < 0)):
            if (states[missing] == ROOT_STATE).any():
                raise ValueError("The root has no arc for a label")
            backoff_weights[missing] += self._failure_weight[states[missing]]
            states[missing] = self._failure_target[states[missing]]
            arc_ids[missing] = self._index.get_indexer(
                self._key(states[missing], labels[missing])
            )
        return self._arcs.target[arc_ids], backoff_weights + self._arcs.weight[arc_ids]

    @staticmethod
    def _key(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        # Multiplying by an odd number keeps keys distinct and spreads them over the hash table.
        return (states << 32 | labels) * 0x2545F4914F6CDD1D
