"""Cover trees over blocks of vectors, as plain arrays.

Every node is a ball around one of its own points.  Its children have half the
covering radius and centres further than that from each other, and the first
child keeps the parent's centre.  Points are ordered so that each node holds a
run of them, which starts with its centre.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class CoverTree(NamedTuple):
    order: np.ndarray  # the points, as row numbers, in the order of the runs
    start: np.ndarray  # each node's run of points
    end: np.ndarray
    radius: np.ndarray  # the greatest distance of a node's points from its centre
    first: np.ndarray  # each node's run of children
    count: np.ndarray  # 0 for leaves


def build(points: np.ndarray, leaf_size: int, lift: np.ndarray | None = None) -> CoverTree:
    """The cover tree of ``points`` (whole numbers as floats, one row each); ``lift`` is one more coordinate.

    A node of at most ``leaf_size`` points, or of equal points, is a leaf.
    """
    lift = np.zeros(len(points)) if lift is None else lift
    norms = (points**2).sum(axis=1)
    order = np.arange(len(points))
    start, end, radius, first, count = [0], [len(points)], [], [], []
    for node, low in enumerate(start):  # the lists grow on the way
        own = order[low : end[node]].copy()
        held, held_norms, held_lift = points[own], norms[own], lift[own]

        def distances(center: int) -> np.ndarray:
            squares = held_norms + held_norms[center] - 2 * (held @ held[center]) + (held_lift - held_lift[center]) ** 2
            return np.sqrt(np.maximum(squares, 0))

        away = distances(0)
        radius.append(away.max(initial=0))
        first.append(len(start))
        if len(own) > leaf_size and radius[node] > 0:
            reach = 2 ** np.ceil(np.log2(radius[node])) / 2
            free = np.ones(len(own), bool)
            done = low
            while True:
                near = np.flatnonzero(free & (away <= reach))
                order[done : done + len(near)] = own[near]
                start.append(done)
                done += len(near)
                end.append(done)
                free[near] = False
                if done == end[node]:
                    break
                away = distances(int(free.argmax()))
        count.append(len(start) - first[node])
    return CoverTree(order, *map(np.array, (start, end, radius, first, count)))


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all runs, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())
