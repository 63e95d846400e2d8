"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its alignment's start index into the low bits.
_SCORE_SCALE = 2**32


class Alignment(NamedTuple):
    """The best local alignment's score and its word span ``start:end`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, keeping only one row of the scoring matrix in memory."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * _SCORE_SCALE
    row = initial_row
    best = Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row + GAP * _SCORE_SCALE, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _SCORE_SCALE)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
