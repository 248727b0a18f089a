"""Comparing two blocks of sets with each other inside a task."""

from __future__ import annotations

import numpy as np

_COLUMNS_AT_ONCE = 1 << 11


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left has in common with each on the right."""
    sides = [(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)) for sets in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    total = np.zeros((len(left), len(right)), np.int64)
    places = [(row[ok], at[ok]) for row, values in sides for at in [np.searchsorted(common, values)]
              for ok in [common[np.minimum(at, len(common) - 1)] == values]] if len(common) else []
    for first in range(0, len(common), _COLUMNS_AT_ONCE):
        flags = []
        for (row, at), sets in zip(places, (left, right), strict=True):
            flag = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
            inside = (at >= first) & (at < first + _COLUMNS_AT_ONCE)
            flag[row[inside], at[inside] - first] = 1
            flags.append(flag)
        total += (flags[0] @ flags[1].T).astype(np.int64)
    return total


def connecting(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Few links that connect whatever the table ``linked`` of rows on the left and right connects."""
    own, other = np.arange(len(left)), np.full(len(right), len(left))
    while True:
        before = own
        other = np.where(linked, own[:, None], len(left)).min(axis=0)
        own = np.minimum(own, np.where(linked, other, len(left)).min(axis=1))
        if (own == before).all():
            break
    hit, reached = np.flatnonzero(own != np.arange(len(left))), np.flatnonzero(other < len(left))
    return np.concatenate([np.stack([left[hit], left[own[hit]]], 1), np.stack([right[reached], left[other[reached]]], 1)])
