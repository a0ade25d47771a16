"""NumPy kernels run inside grouped Arrow tasks, one bounded group at a time.

Distances add one dimension at a time, left to right, exactly as the Spark
expressions in :mod:`farcover.functions.distance` do, so a kernel and a
DataFrame plan agree bit for bit on every comparison.  The kernels never see
more than one group, and callers only hand them groups whose size was counted
first (or is bounded by the parameters, as a coreset is).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

# Cells of a pairwise block; keeps a block of distances near 32 MB.
_BLOCK_CELLS = 4_000_000
# Rows that meet all centers before the next ones do; their distances stay in the processor's cache.
_NEAR_ROWS = 8192
# Rows of which all pairs are compared to find the closest.
_FEW_ROWS = 1024


def sq_dist_to(X: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of every row of X to the point c."""
    s = np.zeros(X.shape[0], dtype=np.float64)
    for i in range(X.shape[1]):
        t = X[:, i] - c[i]
        s += t * t
    return s


def nearest_distances(X: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row's squared distance to its nearest center, infinite without centers, and that center's position, the first at a tie."""
    best, owner = np.full(len(X), np.inf), np.zeros(len(X), dtype=np.int64)
    for start in range(0, len(X), _NEAR_ROWS):
        rows, least, own = (a[start : start + _NEAR_ROWS] for a in (X, best, owner))
        for i, center in enumerate(centers):
            d = sq_dist_to(rows, center)
            closer = np.flatnonzero(d < least)
            least[closer], own[closer] = d[closer], i
    return best, owner


def nested_weights(X: np.ndarray, centers: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``sizes``, how many rows of X are nearest to each of that many first centers."""
    best, owner = nearest_distances(X, centers[:0])
    done = 0
    for size in sorted(set(sizes)):
        least, own = nearest_distances(X, centers[done:size])
        closer = least < best
        best[closer], owner[closer] = least[closer], own[closer] + done
        done = min(size, len(centers))
        yield size, np.bincount(owner, minlength=done)


def squared_distances(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Squared distance of every row of A to every row of B."""
    s = np.zeros((A.shape[0], B.shape[0]), dtype=np.float64)
    for i in range(A.shape[1]):
        t = A[:, i][:, None] - B[:, i][None, :]
        s += t * t
    return s


def _row_blocks(n_rows: int, n_cols: int):
    step = max(1, _BLOCK_CELLS // max(1, n_cols))
    for start in range(0, n_rows, step):
        yield start, min(n_rows, start + step)


def min_pair_distance(X: np.ndarray, positive_only: bool = False) -> float | None:
    """Smallest distance between two different rows (None with fewer than two rows)."""
    if X.shape[0] < 2:
        return None
    distinct = np.unique(X + 0.0, axis=0)
    if len(distinct) < len(X) and not positive_only:
        return 0.0
    if len(distinct) < 2:
        return None
    best = _closest_by_grid(distinct, positive_only) if len(distinct) > _FEW_ROWS else np.inf
    if best == np.inf:
        best = _closest_of_all(distinct, positive_only)
    return None if best == np.inf else best


def _closest_of_all(X: np.ndarray, positive_only: bool) -> float:
    n, best = X.shape[0], np.inf
    for a, b in _row_blocks(n, n):
        d = np.sqrt(squared_distances(X[a:b], X))
        # Only pairs (i, j) with j > i: each unordered pair once, never a row with itself.
        mask = np.arange(n)[None, :] > np.arange(a, b)[:, None]
        mask &= (d > 0) | (not positive_only)
        best = min(best, float(d[mask].min(initial=np.inf)))
    return best


def _closest_by_grid(X: np.ndarray, positive_only: bool) -> float:
    """The closest pair of many distinct rows, by a grid that shrinks with the best distance found.

    Cells are as wide as that distance, so a closer pair lies in one cell or in two neighbours.  While
    neighbours within cells are much closer than a cell is wide, the grid is drawn anew.  Cells are known by a hash, and
    ones that share it only add comparisons.
    """

    def closest(left: np.ndarray, right: np.ndarray) -> float:
        total = np.zeros(len(left))
        for i in range(X.shape[1]):
            gap = X[left, i] - X[right, i]
            total += gap * gap
        d = np.sqrt(total)
        return float((d[d > 0] if positive_only else d).min(initial=np.inf))

    rows, sides = np.arange(len(X)), np.argsort(-np.ptp(X, axis=0))[:3]
    factors = np.array([0x9E3779B97F4A7C1, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D])[: len(sides)]
    best = min(closest(order[1:], order[:-1]) for order in (np.argsort(X[:, i]) for i in sides))
    width = np.inf
    while 0 < best < width / 2 and best < np.inf:
        width = best * (1 + 1e-9)
        cells = (np.floor(X[:, sides] / width).astype(np.int64) * factors).sum(axis=1)
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        same = cells[1:] == cells[:-1]
        best = min(best, closest(order[1:][same], order[:-1][same]))
    if not 0 < best < np.inf:
        return best
    for step in itertools.product((0, 1, -1), repeat=len(sides)):
        if next((s for s in step if s), 1) < 0:
            continue  # the other half of the neighbours
        wanted = cells + (np.array(step) * factors).sum()
        first, last = np.searchsorted(cells, wanted), np.searchsorted(cells, wanted, side="right")
        if not any(step):
            first = rows + 1
        left = rows[first < last]
        while len(left):
            best = min(best, closest(order[left], order[first[left]]))
            first[left] += 1
            left = left[first[left] < last[left]]
    return best


def split_boxes(X: np.ndarray, most: int) -> list[np.ndarray]:
    """Rows in groups of up to ``most`` that lie close together, split at the median of the widest side; each in order."""
    found, parts = [], [np.arange(len(X))]
    while parts:
        part = parts.pop()
        if len(part) <= most:
            found.append(part)
            continue
        widest = int(np.argmax(np.ptp(X[part], axis=0)))
        upper = np.zeros(len(part), bool)
        upper[np.argsort(X[part, widest], kind="stable")[len(part) // 2 :]] = True
        parts += [part[upper], part[~upper]]
    return found


def box_distances(low: np.ndarray, high: np.ndarray, boxes_low: np.ndarray, boxes_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between boxes (rows) and other boxes (columns); a point is a box without extent."""
    near, far = np.zeros((len(low), len(boxes_low))), np.zeros((len(low), len(boxes_low)))
    for i in range(low.shape[1]):
        below, above = boxes_low[:, i] - high[:, i, None], low[:, i, None] - boxes_high[:, i]
        near += np.maximum(0, np.maximum(below, above)) ** 2
        far += np.maximum(boxes_high[:, i] - low[:, i, None], high[:, i, None] - boxes_low[:, i]) ** 2
    return near, far


@dataclass
class FarthestFirst:
    picks: list[int]
    pick_d2: list[float]
    owner: np.ndarray


def farthest_first(X: np.ndarray, m: int) -> FarthestFirst:
    """Farthest-first traversal over rows already sorted in their tie-break order.

    Pick 0 is row 0; each next pick maximises the squared distance to the
    nearest earlier pick, the earliest row winning ties (``argmax`` returns the
    first maximum).  Stops after m picks or when that distance is 0.  ``owner``
    is every row's nearest pick by squared distance, ties to the lower rank,
    kept as a running minimum so one pass does both jobs.
    """
    n = X.shape[0]
    owner = np.zeros(n, dtype=np.int64)
    if n == 0 or m <= 0:
        return FarthestFirst([], [], owner)
    picks = [0]
    pick_d2 = [float("nan")]
    best = sq_dist_to(X, X[0])
    while len(picks) < m:
        j = int(np.argmax(best))
        if not best[j] > 0:
            break
        picks.append(j)
        pick_d2.append(float(best[j]))
        dj = sq_dist_to(X, X[j])
        closer = dj < best
        best = np.where(closer, dj, best)
        owner[closer] = len(picks) - 1
    return FarthestFirst(picks, pick_d2, owner)


@dataclass
class CoverPick:
    index: int
    ball_weight: float
    removed_weight: float
    residual_weight: float


@dataclass
class Cover:
    picks: list[CoverPick]
    residual_weight: float


def _is_integral(w: np.ndarray) -> bool:
    return bool(np.all(np.floor(w) == w)) and float(np.abs(w).sum()) < 2.0**52


def _ball_weights(X, w, cand_idx, nb_idx, radius) -> np.ndarray:
    out = np.zeros(cand_idx.shape[0], dtype=np.float64)
    if radius <= 0 or nb_idx.shape[0] == 0:
        return out
    Xn = X[nb_idx]
    wn = w[nb_idx]
    for a, b in _row_blocks(cand_idx.shape[0], nb_idx.shape[0]):
        inside = np.sqrt(squared_distances(X[cand_idx[a:b]], Xn)) < radius
        out[a:b] = inside.astype(np.float64) @ wn
    return out


def greedy_cover(X: np.ndarray, w: np.ndarray, k: int, r: float, alpha: float) -> Cover:
    """Greedy covering of weighted rows (in tie-break order) with up to k balls at radius r.

    While fewer than k centers exist and uncovered weight is positive: every
    uncovered row's ball weight is the weight of uncovered rows at distance
    strictly below (1+2*alpha)*r, its own included; the heaviest ball (values
    equal after rounding to 6 decimals tie, earliest row wins) gives the next
    center, and every uncovered row at distance at most (3+4*alpha)*r from it
    becomes covered.
    """
    n = X.shape[0]
    select_radius = (1 + 2 * alpha) * r
    remove_radius = (3 + 4 * alpha) * r
    uncovered = np.ones(n, dtype=bool)
    integral = _is_integral(w)
    residual = float(w.sum())
    all_idx = np.arange(n)
    bw = _ball_weights(X, w, all_idx, all_idx, select_radius) if integral else None
    picks: list[CoverPick] = []
    while len(picks) < k and residual > 0 and uncovered.any():
        cand = all_idx[uncovered]
        if integral:
            cand_bw = bw[cand]
        else:
            cand_bw = _ball_weights(X, w, cand, cand, select_radius)
        j = int(cand[int(np.argmax(np.round(cand_bw, 6)))])
        ball = float(cand_bw[int(np.argmax(np.round(cand_bw, 6)))])
        dc = np.sqrt(sq_dist_to(X, X[j]))
        removed = uncovered & (dc <= remove_radius)
        removed_weight = float(w[removed].sum())
        uncovered &= ~removed
        if integral:
            residual -= removed_weight
            gone = all_idx[removed]
            if select_radius > 0 and gone.shape[0] and uncovered.any():
                left = all_idx[uncovered]
                bw[left] -= _ball_weights(X, w, left, gone, select_radius)
        else:
            residual = float(w[uncovered].sum())
        picks.append(CoverPick(j, ball, removed_weight, residual))
    return Cover(picks, residual)


@dataclass
class Guess:
    r: float
    cover: Cover

    @property
    def residual_weight(self) -> float:
        return self.cover.residual_weight


@dataclass
class RadiusSearch:
    r_init: float
    guesses: list[Guess] = field(default_factory=list)

    @property
    def final(self) -> Guess:
        return self.guesses[-1]


def initial_radius(X: np.ndarray, n_first: int) -> float:
    """Half the closest-pair distance among the first n rows; 0 for duplicates or under two rows."""
    d = min_pair_distance(X[:n_first])
    return 0.0 if d is None else d / 2


def radius_search(X: np.ndarray, w: np.ndarray, k: int, z: float, alpha: float, max_guesses: int = 4096) -> RadiusSearch:
    """Doubling radius search: the first guess whose greedy cover leaves weight at most z.

    Starts at r_init over the first k+z+1 rows.  A failed guess at r = 0 moves
    to half the smallest positive distance among those first rows (or among all
    rows when there is none), then doubling goes on from there.
    """
    n_first = int(min(X.shape[0], k + z + 1))
    r = initial_radius(X, n_first)
    search = RadiusSearch(r_init=r)
    if X.shape[0] == 0:
        return search
    for _ in range(max_guesses):
        cover = greedy_cover(X, w, k, r, alpha)
        search.guesses.append(Guess(r, cover))
        if cover.residual_weight <= z:
            return search
        if r == 0:
            pos = min_pair_distance(X[:n_first], positive_only=True)
            if pos is None:
                pos = min_pair_distance(X, positive_only=True)
            r = pos / 2
        else:
            r = 2 * r
    raise RuntimeError("radius search did not converge")
