"""Douglas-Peucker line simplification, planar in degrees.

The recursion has no efficient built-in Spark form, so it runs as an Arrow
function that returns the indices of the points to keep; the points themselves
are then picked with a Spark array expression.  All lines of a batch are split
together, level by level, so the cost of a call does not grow with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines are taken together up to about so many points, which bounds the memory of a call.
POINTS_AT_ONCE = 200_000


def kept_points(x: np.ndarray, y: np.ndarray, starts: np.ndarray, stops: np.ndarray, tol: np.ndarray) -> np.ndarray:
    """Which points Douglas-Peucker keeps of the lines ``starts`` to ``stops``, by distance to the chord segment.

    Both ends of a line are kept.  The interior point farthest from the segment
    joining the ends is kept when it lies farther than ``tol``, and both
    halves are treated the same way.  When the ends coincide the distance is
    to that point.  Ties go to the earliest point.
    """
    keep = np.zeros(len(x), dtype=bool)
    some = stops > starts
    lo, hi, limit = starts[some], stops[some] - 1, (tol * tol)[some]
    keep[lo] = keep[hi] = True
    while True:
        inner = hi - lo > 1
        lo, hi, limit = lo[inner], hi[inner], limit[inner]
        if not len(lo):
            return keep
        n = hi - lo - 1
        first = np.cumsum(n) - n
        span = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(span)) + (lo + 1 - first)[span]
        dx, dy = x[hi] - x[lo], y[hi] - y[lo]
        l2 = dx * dx + dy * dy
        l2[l2 == 0.0] = 1.0
        px, py, dx, dy = x[at] - x[lo][span], y[at] - y[lo][span], dx[span], dy[span]
        t = np.clip((px * dx + py * dy) / l2[span], 0.0, 1.0)
        d2 = (px - t * dx) ** 2 + (py - t * dy) ** 2
        farthest = np.maximum.reduceat(d2, first)
        split = farthest > limit
        found = np.flatnonzero(split[span] & (d2 == farthest[span]))
        mid = at[found[np.unique(span[found], return_index=True)[1]]]
        keep[mid] = True
        lo, hi, limit = np.concatenate([lo[split], mid]), np.concatenate([mid, hi[split]]), np.tile(limit[split], 2)


def dp_keep_indices(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    """Indices that Douglas-Peucker keeps of one line."""
    return np.flatnonzero(kept_points(x, y, np.array([0]), np.array([len(x)]), np.array([tol]))).astype(np.int32)


def _dp_indices_batch(tracks: pa.Array, tol: pa.Array) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(tracks), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    points, tol = tracks.flatten(), tol.to_numpy(zero_copy_only=False)
    x, y = (pc.struct_field(points, i).to_numpy(zero_copy_only=False) for i in (0, 1))
    stops = np.cumsum(sizes)
    starts = stops - sizes
    keep = [np.zeros(0, dtype=bool)]
    part = starts // POINTS_AT_ONCE
    for lines in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(part)) + 1):
        if len(lines):
            a, b = starts[lines[0]], stops[lines[-1]]
            keep.append(kept_points(x[a:b], y[a:b], starts[lines] - a, stops[lines] - a, tol[lines]))
    kept = np.flatnonzero(np.concatenate(keep))
    offsets = np.searchsorted(kept, np.append(starts, stops[-1:])).astype(np.int32)
    index = kept - np.repeat(starts, np.diff(offsets))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(index.astype(np.int32)), mask=tracks.is_null())


# Marked nondeterministic only so the optimizer never copies the call into a
# pushed-down filter; the result depends on the input alone.
_dp_indices = F.arrow_udf(_dp_indices_batch, T.ArrayType(T.IntegerType())).asNondeterministic()


def simplify(track: Column, tolerance_deg: float = 0.001) -> Column:
    """Simplified copy of a track column; NULL stays NULL."""
    idx = _dp_indices(track, F.lit(float(tolerance_deg)))
    return F.when(track.isNull(), F.lit(None)).otherwise(F.transform(idx, lambda i: F.get(track, i)))


def simplify_col(track_col: str, tolerance_deg: float = 0.001) -> Column:
    """Simplified copy of the track in column ``track_col``; NULL stays NULL."""
    return simplify(F.col(track_col), tolerance_deg)
