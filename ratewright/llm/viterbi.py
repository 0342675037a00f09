"""Viterbi decoding of label sequences with a constant penalty for each label change."""

import numpy as np

# Steps are split into chunks (lanes) of this length, and the forward pass is vectorized over them.
LANE_LENGTH = 64


def decode_labels(scores: np.ndarray, is_first: np.ndarray, penalty: int) -> np.ndarray:
    """Return the per-step labels that maximize the total score minus ``penalty`` per label change.

    ``scores`` is an integer array of shape (labels, steps), and ``is_first`` marks the first step
    of each sequence. Ties are broken in favour of the smaller label at the end of a sequence.
    """
    n_steps = scores.shape[1]
    if not n_steps:
        return np.zeros(0, np.int64)
    relative_scores = _forward(
        scores, np.where(is_first, 0, -penalty).astype(scores.dtype)
    )
    is_last = np.append(is_first[1:], True)
    # A label's run starts after the last step where it trailed the best path by more than the
    # penalty, or where the previous sequence ended.
    run_starts = np.zeros(scores.shape, np.int32)
    ends_run = (relative_scores < -penalty) | is_last
    np.maximum.accumulate(
        ends_run[:, :-1] * np.arange(1, n_steps), axis=1, out=run_starts[:, 1:]
    )

    labels = np.full(n_steps, -1)
    ends = np.flatnonzero(is_last)
    while len(ends):
        best_labels = relative_scores[:, ends].argmax(axis=0)
        starts = run_starts[best_labels, ends]
        labels[starts] = best_labels
        ends = starts[~is_first[starts]] - 1
    starts = np.flatnonzero(labels >= 0)
    return np.repeat(labels[starts], np.diff(starts, append=n_steps))


def _forward(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and step, relative to the best at that step.

    Each lane starts from a guessed state and is recomputed whenever the previous lane ends in a
    different one. The initial state's influence fades quickly, so this typically converges to the
    exact result in about two passes.
    """
    n_labels, n_steps = scores.shape
    padding = -n_steps % LANE_LENGTH
    scores = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(n_labels, -1, LANE_LENGTH)
        .transpose(2, 0, 1)
    )
    floors = np.pad(floors, (0, padding)).reshape(-1, LANE_LENGTH).T
    relative_scores = np.empty(scores.shape, scores.dtype)
    initial_states = np.zeros_like(relative_scores[0])
    stale_lanes = np.arange(scores.shape[2])
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = scores.take(stale_lanes, axis=2)
        for step_scores, floor in zip(lane_scores, floors.take(stale_lanes, axis=1)):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero(
                (initial_states[:, 1:] != relative_scores[-1, :, :-1]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_steps]
