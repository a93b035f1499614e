"""Viterbi decoding with a constant penalty for every label change.

Sequences are concatenated and split into equal-length lanes that are processed in lockstep, so a
very long text takes no more steps than a short one. Each lane starts from a speculative boundary
state and is recomputed if its neighbour produces a different one. Scores quickly converge
regardless of the initial state, so two or three passes give the exact result (Maleki, Musuvathi
and Mytkowicz, 2014).
"""

from __future__ import annotations

import numpy as np

_LANE_STEPS = 128


def viterbi_decode(scores: np.ndarray, starts: np.ndarray, penalty: int) -> np.ndarray:
    """Return the highest-scoring label sequence for integer `scores[label, position]`.

    A new sequence begins at each offset in `starts`, where a label change has no penalty.
    """
    n_labels, length = scores.shape
    padding = -length % _LANE_STEPS
    transition_scores = np.full(length + padding, -penalty, scores.dtype)
    transition_scores[starts] = transition_scores[length:] = 0
    lanes = np.pad(scores, ((0, 0), (0, padding))).reshape(n_labels, -1, _LANE_STEPS)
    transition_scores = transition_scores.reshape(-1, _LANE_STEPS).T
    trellis = _forward_pass(
        np.ascontiguousarray(lanes.transpose(2, 0, 1)), transition_scores
    )
    return _backtrack(trellis, transition_scores).T.ravel()[:length]


def _forward_pass(scores: np.ndarray, transition_scores: np.ndarray) -> np.ndarray:
    """Return the best path score for each `[step, label, lane]`, relative to that step's maximum."""
    trellis = np.empty_like(scores)
    boundary_scores = np.zeros_like(scores[0])
    lanes = np.arange(scores.shape[2])
    while lanes.size:
        prev_scores = boundary_scores.take(lanes, axis=1)
        lane_scores = scores.take(lanes, axis=2)
        for step_scores, transition_score in zip(
            lane_scores, transition_scores.take(lanes, axis=1), strict=True
        ):
            step_scores += np.maximum(prev_scores, transition_score)
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        trellis[:, :, lanes] = lane_scores
        lanes = 1 + np.flatnonzero(
            (boundary_scores[:, 1:] != trellis[-1, :, :-1]).any(axis=0)
        )
        boundary_scores[:, 1:] = trellis[-1, :, :-1]
    return trellis


def _backtrack(trellis: np.ndarray, transition_scores: np.ndarray) -> np.ndarray:
    """Backtrack the best path, keeping a label unless switching from the top label is no worse."""
    best_labels = trellis.argmax(axis=1)
    next_transition_scores = np.vstack(
        [transition_scores[1:], np.append(transition_scores[0, 1:], 0)]
    )
    labels = np.empty_like(best_labels)
    boundary_labels = best_labels[-1].copy()
    lanes = np.arange(trellis.shape[2])
    while lanes.size:
        label = boundary_labels[lanes]
        for step in reversed(range(_LANE_STEPS)):
            keep_label = (
                trellis[step][label, lanes] > next_transition_scores[step][lanes]
            )
            labels[step][lanes] = label = np.where(
                keep_label, label, best_labels[step][lanes]
            )
        lanes = np.flatnonzero(boundary_labels[:-1] != labels[0, 1:])
        boundary_labels[:-1] = labels[0, 1:]
    return labels
