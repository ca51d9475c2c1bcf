"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from aeromart.llm.hashing import run_sums


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: int
    total_after: int
    # Index of the nearest earlier candidate with a lower ``total_before``, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: Iterable[int]) -> list[tuple[int, int, int]]:
    """Return the first position, last position and score of each maximal segment, in order."""
    candidates: list[_Candidate] = []
    total = 0
    for position, score in enumerate(scores):
        first = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            first = merged.first
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(first, position, total_before, total, lower))
    return [(c.first, c.last, c.total_after - c.total_before) for c in candidates]


class ClampedPrefixSums:
    """Vectorised prefix sums of many integer sequences, clamped at 0 as in Kadane's algorithm.

    Sequence i is ``scores[offsets[i] : offsets[i + 1]]``, and ``best[i]`` is the score of its best
    segment, or 0. A maximal segment never spans a reset to 0 or scores above the peak of its run of
    positive sums, so runs with a low peak, which are the vast majority, can be skipped.
    """

    def __init__(self, scores: np.ndarray, offsets: np.ndarray):
        # Reset the sum before each sequence by subtracting the previous one's total positive score.
        reset_scores = np.append(0, -run_sums(np.maximum(scores, 0), offsets)[:-1])
        self._scores = np.insert(scores, offsets[:-1], reset_scores)
        self._drops = offsets[:-1] + np.arange(len(reset_scores))
        prefix_sums = np.cumsum(self._scores)
        self._heights = prefix_sums - np.minimum.accumulate(prefix_sums)
        self.best = np.maximum.reduceat(self._heights, self._drops)

    def segments_above(self, thresholds: np.ndarray) -> np.ndarray:
        """Return the maximal segments above their sequence's threshold, which must be non-negative.

        The four rows hold each segment's sequence, first and last index in ``scores``, and score.
        """
        starts = np.flatnonzero((self._heights[:-1] == 0) & (self._heights[1:] > 0))
        sequence_ids = np.searchsorted(self._drops, starts, "right") - 1
        candidate_runs = np.flatnonzero(
            np.maximum.reduceat(self._heights, starts) > thresholds[sequence_ids]
        )
        ends = np.append(starts[1:], len(self._heights))
        segments = []
        for sequence_id, start, end in zip(
            sequence_ids[candidate_runs], starts[candidate_runs], ends[candidate_runs]
        ):
            last_positive = start + np.flatnonzero(self._heights[start:end])[-1]
            offset = start - sequence_id - 1
            segments += [
                (sequence_id, offset + first, offset + last, score)
                for first, last, score in find_maximal_segments(
                    self._scores[start : last_positive + 1].tolist()
                )
                if score > thresholds[sequence_id]
            ]
        return np.array(segments, np.int64).reshape(-1, 4).T
