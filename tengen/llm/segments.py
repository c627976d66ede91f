"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    last_lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side. Each candidate
    points to the nearest earlier one that starts at a lower prefix sum. Searches follow these pointers, so no
    candidate is traversed twice.
    """
    totals = np.concatenate([[0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for pos, sum_before, sum_after in zip(
        positive.tolist(), totals[positive].tolist(), totals[positive + 1].tolist()
    ):
        start, prev_idx = pos, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.total_before < sum_before:
                if prev.total_after >= sum_after:
                    break
                start, sum_before = prev.start, prev.total_before
                del candidates[prev_idx:]
            prev_idx = prev.last_lower
        candidates.append(_Candidate(start, pos + 1, sum_before, sum_after, prev_idx))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
