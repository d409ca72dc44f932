"""Viterbi decoding of label sequences with a constant penalty for each label change."""

import numpy as np

LANE_LENGTH = 64


def viterbi_decode(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the labels that maximise the total score minus a penalty for each label change.

    ``scores`` holds small integers, with one row per label and one column per item. A new sequence
    begins at each index in ``sequence_starts``. Ties prefer the next item's label, then the lowest
    label.
    """
    is_continuation = np.ones(scores.shape[1] + 1, bool)
    is_continuation[sequence_starts] = is_continuation[0] = is_continuation[-1] = False
    path_scores = _forward_pass(scores, is_continuation[:-1], penalty)

    best_labels = path_scores.argmax(axis=0)
    labels = best_labels.copy()
    pending = np.flatnonzero(labels[:-1] != labels[1:])
    while len(pending := pending[is_continuation[pending + 1]]):
        next_labels = labels[pending + 1]
        new_labels = np.where(
            path_scores[next_labels, pending] >= -penalty,
            next_labels,
            best_labels[pending],
        )
        changed = new_labels != labels[pending]
        labels[pending] = new_labels
        pending = pending[changed] - 1
    return labels


def _forward_pass(
    scores: np.ndarray, is_continuation: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each label and item, relative to the best label at that item.

    Items are split into short lanes that are processed in lockstep, and a lane is recomputed
    whenever its input state changes. States converge within a few items, so two passes are typical
    (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence").
    """
    num_labels, num_items = scores.shape
    num_lanes = num_items // LANE_LENGTH + 1
    padding = (0, num_lanes * LANE_LENGTH - num_items)
    scores = (
        np.pad(scores, ((0, 0), padding))
        .reshape(num_labels, num_lanes, -1)
        .transpose(2, 0, 1)
    )
    is_continuation = np.pad(is_continuation, padding).reshape(num_lanes, -1).T

    path_scores = np.empty((num_labels, num_lanes, LANE_LENGTH), scores.dtype)
    input_states = np.zeros((num_labels, num_lanes + 1), scores.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = input_states[:, stale_lanes]
        steps = np.ascontiguousarray(scores[:, :, stale_lanes])
        for step, carry_mask in zip(steps, is_continuation[:, stale_lanes]):
            step += state * carry_mask
            step -= step.max(axis=0)
            state = np.maximum(step, -penalty)
        path_scores[:, stale_lanes] = steps.transpose(1, 2, 0)
        changed = (state != input_states[:, stale_lanes + 1]).any(axis=0)
        input_states[:, stale_lanes + 1] = state
        stale_lanes = stale_lanes[changed & (stale_lanes + 1 < num_lanes)] + 1
    return path_scores.reshape(num_labels, -1)[:, :num_items]
