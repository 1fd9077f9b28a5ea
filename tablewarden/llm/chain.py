"""The forward-backward algorithm for a linear-chain conditional random field, over concatenated sequences.

Arrays have one row per label and one column per position. `is_start` marks the first position of each sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LANE_LENGTH = 128
# Lower bound on a label's log score relative to the best label, which prevents float32 products from underflowing.
_MIN_SCORE = -25.0
_TOLERANCE = 1e-5


class Messages(NamedTuple):
    """Emission potentials (`own`), forward messages (`before`) and backward messages (`after`) at each position."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def marginals(self) -> np.ndarray:
        return _normalize(self.own * self.before * self.after)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Messages:
    """Compute messages from the log potentials `scores` and `transitions`. `transitions[a, b]` is from `a` to `b`."""
    emissions = np.exp(
        np.maximum(scores - scores.max(axis=0), _MIN_SCORE), dtype=np.float32
    )
    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float32)
    backward = _propagate_messages(
        emissions[:, ::-1], transition_weights, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    return Messages(
        emissions,
        _propagate_messages(emissions, transition_weights.T.copy(), is_start),
        backward,
    )


def expected_transitions(
    messages: Messages, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the expected transition count for each pair of labels."""
    transition_weights = np.exp(transitions - transitions.max())
    outgoing = _normalize(messages.own * messages.before)[:, :-1]
    incoming = (messages.own * messages.after)[:, 1:]
    scale = ~is_start[1:] / (outgoing * (transition_weights @ incoming)).sum(axis=0)
    return transition_weights * ((outgoing * scale) @ incoming.T)


def _propagate_messages(
    own: np.ndarray, transition_weights: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message at each position, given the emission potentials `own`.

    Positions are split into fixed-length lanes that are vectorized together, so one long text costs no more than many
    short ones. Each lane starts from a uniform message. Later passes restart from the previous lane's output and stop
    once the messages no longer change, usually after a few words. At convergence they match a sequential pass.
    """
    num_labels, length = own.shape
    padding = -length % _LANE_LENGTH
    own = np.pad(own, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, _LANE_LENGTH
    )
    own = np.ascontiguousarray(own.transpose(2, 0, 1))
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, _LANE_LENGTH).T
    )
    messages = np.full_like(own, np.nan)
    lanes = np.arange(own.shape[2])
    message = np.ones((num_labels, len(lanes)), np.float32)
    for step in range(_LANE_LENGTH):
        message[:, is_start[step]] = 1
        messages[step] = message
        message = transition_weights @ _normalize(message * own[step])
    while len(lanes):
        has_successor = lanes + 1 < own.shape[2]
        lanes = lanes[has_successor] + 1
        message = message[:, has_successor]
        for step in range(_LANE_LENGTH):
            previous = messages[step][:, lanes]
            has_changed = (np.abs(message - previous) > _TOLERANCE * previous).any(
                axis=0
            ) & ~is_start[step, lanes]
            lanes = lanes[has_changed]
            message = message[:, has_changed]
            if not len(lanes):
                break
            messages[step][:, lanes] = message
            message = transition_weights @ _normalize(message * own[step][:, lanes])
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
