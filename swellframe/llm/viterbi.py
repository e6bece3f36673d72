"""Batched Viterbi decoding with a uniform state transition penalty."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STEPS_PER_LANE = 128


class Spans(NamedTuple):
    """Runs of consecutive steps with the same state, sorted by ``start``. ``end`` is exclusive."""

    start: np.ndarray
    end: np.ndarray
    state: np.ndarray


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> Spans:
    """Find the highest-scoring path for each sequence delimited by ``offsets``, deducting ``penalty`` per transition.

    ``scores`` is an integer array of shape (n_states, n_steps). Ties favour fewer transitions and lower state indices.
    """
    is_sequence_start = np.zeros(scores.shape[1] + 1, bool)
    is_sequence_start[offsets] = True
    deficits = _path_score_deficits(scores, is_sequence_start[:-1], penalty)
    # A span starts at the beginning of a sequence, or after its state trailed the best path by more than the penalty.
    is_span_start = np.tile(is_sequence_start, (len(scores), 1))
    is_span_start[:, 1:] |= deficits < -penalty
    flat_starts = np.flatnonzero(is_span_start)
    stride = len(is_sequence_start)

    ends = offsets[1:][np.diff(offsets) > 0]
    spans = [(ends[:0],) * 3]
    while len(ends):
        states = deficits[:, ends - 1].argmax(axis=0)
        starts = (
            flat_starts[np.searchsorted(flat_starts, states * stride + ends) - 1]
            - states * stride
        )
        spans.append((starts, ends, states))
        ends = starts[~is_sequence_start[starts]]
    starts, ends, states = map(np.concatenate, zip(*spans))
    order = np.argsort(starts)
    return Spans(starts[order], ends[order], states[order])


def _path_score_deficits(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the score of the best path ending at each state and step, relative to the best path at that step.

    Steps are split into lanes that are processed in parallel. A lane is recomputed whenever the previous lane's final
    deficits differ from the ones it started with. Because deficits are clipped at the penalty, a lane quickly becomes
    independent of its initial values, and the result is exact after two or three passes (Maleki, Musuvathi and
    Mytkowicz, "Parallelizing dynamic programming through rank convergence", 2014).
    """
    n_states, n_steps = scores.shape
    padding = -n_steps % _STEPS_PER_LANE
    step_scores = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_states, -1, _STEPS_PER_LANE)
        .transpose(2, 0, 1)
    )
    is_continuation = (
        np.pad(~is_sequence_start, (0, padding)).reshape(-1, _STEPS_PER_LANE).T
    )
    deficits = np.empty(step_scores.shape, np.int32)
    carry_in = np.zeros(step_scores.shape[1:], np.int32)
    lanes = np.arange(carry_in.shape[1])
    while len(lanes):
        current = carry_in[:, lanes]
        lane_scores = np.take(step_scores, lanes, axis=2)
        carry_mask = np.take(is_continuation, lanes, axis=1)
        for step in range(_STEPS_PER_LANE):
            lane_scores[step] += np.maximum(current, -penalty) * carry_mask[step]
            lane_scores[step] -= lane_scores[step].max(axis=0)
            current = lane_scores[step]
        deficits[:, :, lanes] = lane_scores
        carry_out = np.maximum(deficits[-1, :, :-1], -penalty)
        lanes = np.flatnonzero((carry_out != carry_in[:, 1:]).any(axis=0)) + 1
        carry_in[:, 1:] = carry_out
    return deficits.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_steps]
