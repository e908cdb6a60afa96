"""Balls of nearby points, built middle-out from anchors, for exact nearest-entry searches.

An anchor owns the points nearest to it.  Each new anchor is the point furthest from its
own anchor, and takes over what is nearer to it; the triangle inequality spares most
comparisons.  The anchors' balls are merged pairwise into larger ones, and large ones
are split in the same way.  Every ball caches the sum and the number of its points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Balls with no more points than this are not split.
LEAF_POINTS = 100


def _distance(points: np.ndarray, place: np.ndarray) -> np.ndarray:
    apart = points - place
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


@dataclass
class Balls:
    """Points in the order of the tree and, for every ball, its slice of them; ball 0 holds all."""

    points: np.ndarray  # (n, width) whole numbers
    counts: np.ndarray  # how often each point occurs
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray  # (balls, 2), -1 for leaves
    radius: np.ndarray

    def __post_init__(self):
        weighted = np.column_stack([self.points * self.counts[:, None], self.counts])
        upto = np.vstack([np.zeros((1, weighted.shape[1]), np.int64), np.cumsum(weighted, axis=0)])
        #: Sum over the points of each ball, by position, and last their number.
        self.sums = upto[self.end] - upto[self.start]
        self.centre = self.sums[:, :-1] / self.sums[:, -1:]


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """The points (their indexes) of about sqrt(n) anchors."""
    wanted = int(np.ceil(np.sqrt(len(points))))
    places, owner = [0], np.zeros(len(points), np.int64)
    away = _distance(points, points[0])
    while len(places) < wanted:
        far = int(away.argmax())
        if away[far] == 0:
            break
        between = _distance(points[places], points[far])
        # A point nearer to its anchor than half the way between the two anchors stays.
        open_ = np.flatnonzero(away > between[owner] / 2)
        distance = _distance(points[open_], points[far])
        taken = distance < away[open_]
        away[open_[taken]], owner[open_[taken]] = distance[taken], len(places)
        places.append(far)
    order = np.argsort(owner, kind="stable")
    return [own for own in np.split(order, np.cumsum(np.bincount(owner, minlength=len(places)))[:-1]) if len(own)]


def _merged(centres: np.ndarray, radii: np.ndarray, nodes: list) -> object:
    """One nested pair of all ``nodes``, those with the smallest common ball joined first."""
    size = len(nodes)
    apart = np.linalg.norm(centres[:, None] - centres, axis=2)
    common = np.maximum(np.maximum(radii[:, None], radii), (apart + radii[:, None] + radii) / 2)
    np.fill_diagonal(common, np.inf)
    for _ in range(size - 1):
        a, b = divmod(int(common.argmin()), size)
        radius, apart_ab = common[a, b], np.linalg.norm(centres[a] - centres[b])
        toward = 0.0 if apart_ab == 0 else min(1.0, max(0.0, (radius - radii[a]) / apart_ab))
        centres[a] += (centres[b] - centres[a]) * toward
        radii[a], nodes[a] = radius, (nodes[a], nodes[b])
        common[b], common[:, b] = np.inf, np.inf
        row = np.maximum(np.maximum(radius, radii), (_distance(centres, centres[a]) + radius + radii) / 2)
        row[np.isinf(common[a])] = np.inf
        row[a] = np.inf
        common[a], common[:, a] = row, row
    return nodes[a] if size > 1 else nodes[0]


def _nested(points: np.ndarray, own: np.ndarray, leaf_points: int) -> object:
    """The tree over the points ``own``: pairs of trees, or arrays of indexes as leaves."""
    if len(own) <= leaf_points:
        return own
    parts = _anchors(points[own])
    if len(parts) == 1:
        return own
    members = [own[p] for p in parts]
    centres = np.array([points[m].mean(axis=0) for m in members])
    radii = np.array([_distance(points[m], c).max() for m, c in zip(members, centres)])
    return _merged(centres, radii, [_nested(points, m, leaf_points) for m in members])


def build_balls(points: np.ndarray, counts: np.ndarray, leaf_points: int = LEAF_POINTS) -> tuple[Balls, np.ndarray]:
    """The tree over different ``points``, and the order in which it has them."""
    exact = points.astype(np.float64)
    start, end, child, order, done = [], [], [], [], 0
    waiting = [(_nested(exact, np.arange(len(points)), leaf_points), -1, 0)]
    while waiting:
        node, parent, side = waiting.pop()
        ball = len(start)
        start.append(done)
        child.append([-1, -1])
        if parent >= 0:
            child[parent][side] = ball
        if isinstance(node, tuple):
            end.append(-1)
            waiting += [(node[1], ball, 1), (node[0], ball, 0)]
        else:
            order.append(node)
            done += len(node)
            end.append(done)
    for ball in reversed(range(len(start))):  # children come after their parents
        if end[ball] < 0:
            end[ball] = end[child[ball][1]]
    order = np.concatenate(order)
    balls = Balls(points[order], counts[order], np.array(start), np.array(end), np.array(child), np.zeros(len(start)))
    exact = exact[order]
    balls.radius = np.array([_distance(exact[a:b], c).max()
                             for a, b, c in zip(balls.start, balls.end, balls.centre)])
    return balls, order


def nearest_entries(balls: Balls, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry (ties: the first), and every entry's sums over its points.

    The tree is searched from the top, a level at a time.  A ball inherits the entries
    that its parent could not rule out, and rules out those that are too far for any of
    its points.  A ball left with one entry belongs to it whole, with its cached sums.
    """
    nearest = np.zeros(len(balls.points), np.int64)
    sums = np.zeros((len(entries), balls.points.shape[1] + 1), np.int64)
    level = np.zeros(1, np.int64)
    candidates, lengths = np.arange(len(entries)), np.array([len(entries)])
    while len(level):
        ball = np.repeat(np.arange(len(level)), lengths)
        distance = np.sqrt(((balls.centre[level][ball] - entries[candidates]) ** 2).sum(axis=1))
        least = np.minimum.reduceat(distance, np.cumsum(lengths) - lengths)
        reach = least + 2 * balls.radius[level]
        near = distance <= (reach * (1 + 1e-9) + 1e-6)[ball]
        ball, candidates = ball[near], candidates[near]
        lengths = np.bincount(ball, minlength=len(level))
        first = np.cumsum(lengths) - lengths
        owned = lengths == 1
        np.add.at(sums, candidates[first[owned]], balls.sums[level[owned]])
        for at, entry in zip(level[owned], candidates[first[owned]]):
            nearest[balls.start[at]: balls.end[at]] = entry
        leaves = ~owned & (balls.child[level, 0] < 0)
        for at, a, n in zip(level[leaves], first[leaves], lengths[leaves]):
            own, left = slice(balls.start[at], balls.end[at]), candidates[a: a + n]
            squares = ((balls.points[own, None] - entries[left]) ** 2).sum(axis=2)
            nearest[own] = chosen = left[squares.argmin(axis=1)]
            np.add.at(sums, chosen, np.column_stack(
                [balls.points[own] * balls.counts[own, None], balls.counts[own]]))
        split = np.flatnonzero(~owned & ~leaves)
        inherited = [candidates[first[s]: first[s] + lengths[s]] for s in split]
        candidates = np.concatenate([c for c in inherited for _ in (0, 1)]) if len(split) else candidates[:0]
        lengths = np.repeat(lengths[split], 2)
        level = balls.child[level[split]].reshape(-1)
    return nearest, sums
