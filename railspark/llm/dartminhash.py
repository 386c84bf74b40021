"""DartMinHash: weighted minwise signatures from darts thrown at the elements.

Imagine a board for every element, with weight on one axis and rank on the
other. Darts fall on it at a fixed rate and at places that depend on the
element alone. A set of weighted elements keeps the darts below its weights;
each dart names one of the signature's coordinates, and the dart of lowest rank
wins it. Two sets agree in a coordinate with the probability of their weighted
Jaccard similarity. Only the lowest ranks are thrown, a number that depends on
the length of the signature and not on it times the number of elements.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _regions(elements, weights, owners):
    """Bands of the boards that lie below a weight: [0, 1), [1, 2), [2, 4), ..."""
    low, width = np.zeros(len(elements)), np.ones(len(elements))
    parts = []
    while len(elements):
        parts.append((mix(elements + low.astype(np.uint64) * _STEP), low, width, weights, owners))
        above = weights > low + width
        elements, weights, owners = elements[above], weights[above], owners[above]
        low = (low + width)[above]
        width = low.copy()
    return [np.concatenate(column) for column in zip(*parts)]


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, sets: int,
               length: int) -> np.ndarray:
    """Signatures (``sets`` x ``length``, uint64) of sets of weighted elements.

    Element i, a 64-bit hash with a positive weight, belongs to set
    ``owners[i]``. Sets without elements get zeros.
    """
    out = np.zeros((sets, length), np.uint64)
    totals = np.bincount(owners, weights, sets)
    darts = length * (np.log(length) + 2)
    todo = totals > 0
    while todo.any():
        mine = todo[owners]
        board, low, width, weight, owner = _regions(elements[mine], weights[mine], owners[mine])
        limit = darts / np.where(totals > 0, totals, 1)
        best = np.full(sets * length, np.inf)
        winner = np.zeros(sets * length, np.uint64)
        rank = np.zeros(len(board))
        while len(board):
            board = board + _STEP
            dart = mix(board)
            # Waiting times between a board's darts are exponential.
            rank = rank - np.log1p((dart >> np.uint64(11)) * -(2.0**-53)) / width
            near = rank < limit[owner]
            board, low, width, weight, owner, rank, dart = (
                x[near] for x in (board, low, width, weight, owner, rank, dart))
            place = mix(dart ^ _STEP)
            hit = low + width * ((place & np.uint64(0xFFFFFFFF)) * 2.0**-32) < weight
            slot = (owner * length + ((place >> np.uint64(32)) % np.uint64(length)).astype(np.int64))[hit]
            height, name = rank[hit], dart[hit]
            np.minimum.at(best, slot, height)
            won = best[slot] == height
            winner[slot[won]] = name[won]
        full = np.isfinite(best.reshape(sets, length)).all(1) & todo
        out[full] = winner.reshape(sets, length)[full]
        todo &= ~full
        darts *= 2
    return out
