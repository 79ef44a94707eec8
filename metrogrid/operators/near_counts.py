"""How many points lie around each position, without listing the pairs.

Around a position, most of a thin row of points is clearly inside or outside of the
circle.  Rows are sorted, so the inside is counted from running totals; distances
are worked out only for the few points where the circle crosses the row.
"""

from __future__ import annotations

import numpy as np

#: Positions that are looked at together.
CHUNK = 4096
#: Relative slack for rounding: points this close to the circle have their distance checked.
_SLACK = 1e-6


def weights_within(at: np.ndarray, points: np.ndarray, weights: np.ndarray, eps: float) -> np.ndarray:
    """For each position of ``at`` (rows x, y), the sum of the ``weights`` of the
    ``points`` at Euclidean distance ``<= eps``."""
    out = np.zeros(len(at), np.int64)
    if not len(at) or not len(points):
        return out
    low = points.min(axis=0)
    _, crowd = np.unique(((points - low) // eps) @ np.array([1.0, 1 << 26]), return_counts=True)
    # Thinner rows take more searches and leave fewer distances to check.
    n_rows = int(np.clip(np.sqrt((crowd.astype(float) ** 2).sum() / len(points)), 1, 1000))
    height = eps / n_rows
    span = points[:, 0].max() - low[0]
    width = span + 4 * eps

    def row_of(p: np.ndarray) -> np.ndarray:
        return np.floor((p[:, 1] - low[1]) / height)

    key = row_of(points) * width + (points[:, 0] - low[0])
    order = np.argsort(key)
    key, px, py = key[order], *points[order].T
    total = np.concatenate([[0], np.cumsum(weights[order])])
    asked = np.lexsort((at[:, 0], row_of(at)))
    for some in np.split(asked, range(CHUNK, len(asked), CHUNK)):
        x, y, home = *at[some].T, row_of(at[some])
        for step in range(-n_rows - 1, n_rows + 2):
            row = home + step
            bottom = low[1] + row * height
            near = np.maximum(0, np.maximum(bottom - y, y - bottom - height))
            far = np.maximum(np.abs(bottom - y), np.abs(bottom + height - y))

            def ends(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                left, right = (row * width + np.clip(x - low[0] + d, -eps, span + eps) for d in (-half, half))
                return np.searchsorted(key, left), np.searchsorted(key, right, "right")

            first, last = ends(np.sqrt(np.maximum(0, (eps * (1 + _SLACK)) ** 2 - near ** 2)) + eps * _SLACK)
            room = (eps * (1 - _SLACK)) ** 2 - (far + eps * _SLACK) ** 2
            inner, outer = (np.where(room > 0, e, first) for e in ends(np.sqrt(np.maximum(0, room))))
            out[some] += total[outer] - total[inner]
            for start, stop in ((first, inner), (outer, last)):
                n = stop - start
                who = np.repeat(np.arange(len(some)), n)
                point = np.arange(len(who)) + np.repeat(start - np.cumsum(n) + n, n)
                dx, dy = px[point] - x[who], py[point] - y[who]
                close = np.sqrt(dx * dx + dy * dy) <= eps
                weight = total[point + 1] - total[point]
                out[some] += np.bincount(who[close], weight[close], len(some)).astype(np.int64)
    return out
