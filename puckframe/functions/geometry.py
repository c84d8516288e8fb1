"""Rink geometry on Columns.

Coordinates are feet with the centre at (0, 0) and the nets at x = -89 and
x = 89.  Every rounding is half to even, as in Python and pandas.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_X = 89.0

# Shot-map grid: right-closed 4 ft bins over lateral y in (-41, 39] and over
# distance from the goal line in (0, 92].
BIN_FEET = 4.0
Y_LOW, Y_HIGH, Y_BINS = -41.0, 39.0, 20
DIST_LOW, DIST_HIGH, DIST_BINS = 0.0, 92.0, 23
GRID_CELLS = Y_BINS * DIST_BINS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_x(side) -> Column:
    """x of the net on ``side``: 89 for 'right', -89 for 'left', else NULL."""
    s = _col(side)
    return F.when(s == "right", F.lit(NET_X)).when(s == "left", F.lit(-NET_X))


def opposite_side(side) -> Column:
    s = _col(side)
    return F.when(s == "right", F.lit("left")).when(s == "left", F.lit("right"))


def distance(x, y, x0, y0=None) -> Column:
    """Unrounded Euclidean distance between two points (``y0`` defaults to 0)."""
    dy = _col(y) if y0 is None else _col(y) - _col(y0)
    return F.hypot(_col(x) - _col(x0), dy)


def rounded(value) -> Column:
    """Round half to even, as an integer."""
    return F.bround(_col(value)).cast("int")


def shot_angle(x, y, nx, geometric: bool = False) -> Column:
    """Unsigned shot angle in whole degrees relative to the net at ``nx``.

    0 when y = 0; 90 on the goal line; otherwise ``atan(|y| / |x - nx|)`` in
    degrees, plus 90 when the shot comes from behind the net.  With
    ``geometric=True`` the angle behind the net is ``180 - atan(...)`` and a
    shot straight behind it is 180.
    """
    x, y, nx = _col(x), _col(y), _col(nx)
    dx = F.abs(x - nx)
    base = F.degrees(F.atan(F.abs(y) / dx))
    behind = ((nx > 0) & (x > nx)) | ((nx < 0) & (x < nx))
    if geometric:
        angle = (
            F.when(y == 0, F.when(behind, F.lit(180.0)).otherwise(F.lit(0.0)))
            .when(dx == 0, F.lit(90.0))
            .when(behind, 180.0 - base)
            .otherwise(base)
        )
    else:
        angle = (
            F.when(y == 0, F.lit(0.0))
            .when(dx == 0, F.lit(90.0))
            .when(behind, base + 90.0)
            .otherwise(base)
        )
    return F.when(nx.isNotNull() & x.isNotNull() & y.isNotNull(), rounded(angle))


def attack_x(x, side) -> Column:
    """x mirrored into one attacking half: negated when the raw side is 'right'."""
    return F.when(_col(side) == "right", -_col(x)).otherwise(_col(x))


def right_closed_bin(value, low: float, high: float, width: float = BIN_FEET) -> Column:
    """0-based index of the right-closed bin ``(low + k w, low + (k + 1) w]``.

    NULL outside ``(low, high]``.  ``width_bucket`` is left-closed, so the
    index is computed directly.
    """
    v = _col(value)
    return F.when(
        (v > low) & (v <= high), (F.ceil((v - F.lit(low)) / F.lit(width)) - 1).cast("int")
    )


def gaussian_weights(sigma: float = 1.5, radius: int = 6) -> list[tuple[int, float]]:
    """Normalized 1-D Gaussian weights for offsets ``-radius..radius``."""
    raw = [(k, math.exp(-(k * k) / (2.0 * sigma * sigma))) for k in range(-radius, radius + 1)]
    total = sum(w for _, w in raw)
    return [(k, w / total) for k, w in raw]


def reflect_index(i: int, n: int) -> int:
    """Reflect an index at the grid edges, repeating the edge cell."""
    while i < 0 or i >= n:
        if i < 0:
            i = -i - 1
        if i >= n:
            i = 2 * n - i - 1
    return i
