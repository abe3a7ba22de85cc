"""Where a track runs inside a corridor, and where it meets itself.

Both compare the segments of one track with others nearby.  As rows of a join
each pair of segments costs far more than its arithmetic, so they run as Arrow
functions over whole tracks.  Spark pairs tracks with parts of routes, deals
them to tasks and merges the results.  Positions along a track are written
``s = segment + t`` with ``t`` in [0, 1].
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcover.functions.tracks import GRID_UNITS_PER_DEG

# Tracks are clipped together up to about so many points, which bounds the memory of a call.
POINTS_AT_ONCE = 50_000
# So many pairs of segments are compared at once.
PAIRS_AT_ONCE = 1_000_000


def _stretches(start: str, end: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(start, T.DoubleType()), T.StructField(end, T.DoubleType())]))


def _lists(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The fields of a column of lists of structs, and where each row starts and stops in them."""
    stops = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    items = column.flatten()
    fields = [pc.struct_field(items, i).to_numpy(zero_copy_only=False) for i in range(items.type.num_fields)]
    return fields, np.append(0, stops[:-1])[:len(stops)], stops


def _by_row(rows: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """``values`` as ``n`` lists, by their ascending row numbers."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def capsule_interval(px, py, dx, dy, bx, by, r: float) -> tuple[np.ndarray, np.ndarray]:
    """t0, t1: where P + t d (t in [0, 1]) lies within ``r`` of the segment (0, 0)-(bx, by); none if t0 > t1.

    That ground is convex: two discs and a rectangle between them.
    """
    lo, hi = np.full(len(px), np.inf), np.full(len(px), -np.inf)

    def add(a, b):
        some = a <= b
        lo[some], hi[some] = np.minimum(lo, a)[some], np.maximum(hi, b)[some]

    with np.errstate(all="ignore"):
        a = dx * dx + dy * dy
        for ox, oy in ((px, py), (px - bx, py - by)):
            b, c = 2 * (dx * ox + dy * oy), ox * ox + oy * oy - r * r
            disc = b * b - 4 * a * c
            root = np.sqrt(disc)
            met = np.where(a == 0, c <= 0, disc >= 0)
            add(np.where(met, np.where(a == 0, 0.0, np.maximum(0.0, (-b - root) / (2 * a))), 1.0),
                np.where(met, np.where(a == 0, 1.0, np.minimum(1.0, (-b + root) / (2 * a))), 0.0))
        length = np.sqrt(bx * bx + by * by)
        ux, uy = bx / length, by / length
        t0, t1 = np.zeros(len(px)), np.ones(len(px))
        for at, speed, low, high in ((px * ux + py * uy, dx * ux + dy * uy, 0.0, length), (px * uy - py * ux, dx * uy - dy * ux, -r, r)):
            u, v = (low - at) / speed, (high - at) / speed
            inside = (at >= low) & (at <= high)
            t0 = np.maximum(t0, np.where(speed == 0, np.where(inside, 0.0, 1.0), np.minimum(u, v)))
            t1 = np.minimum(t1, np.where(speed == 0, np.where(inside, 1.0, 0.0), np.maximum(u, v)))
        add(t0, t1)
    return lo, hi


def union(row: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching intervals [lo, hi] of a row merged, in order."""
    order = np.lexsort((hi, row))
    ends, rank = hi[order], np.empty(len(row), dtype=np.int64)
    rank[order] = np.arange(len(row))
    order = np.lexsort((lo, row))
    row, lo = row[order], lo[order]
    # Later rows have higher ranks, so the highest end so far is one of the same row.
    reach = ends[np.maximum.accumulate(rank[order])]
    new = np.append(True, (row[1:] != row[:-1]) | (lo[1:] > reach[:-1]))[:len(row)]
    return row[new], lo[new], reach[np.append(new[1:], True)[:len(row)]]


def runs_in_corridor(radius_m: float):
    """Arrow function: the stretches (s0, s1) of a track within ``radius_m`` of route segments.

    Takes the track and the segments: x0, y0, x1, y1 and metres per degree kx and ky.
    """
    def clip(tracks: pa.Array, segments: pa.Array) -> pa.Array:
        (x, y), starts, stops = _lists(tracks)
        (x0, y0, x1, y1, kx, ky), first, last = _lists(segments)
        # A metre more than the radius, for rounding.
        xlo, xhi = np.minimum(x0, x1) - (radius_m + 1) / kx, np.maximum(x0, x1) + (radius_m + 1) / kx
        ylo, yhi = np.minimum(y0, y1) - (radius_m + 1) / ky, np.maximum(y0, y1) + (radius_m + 1) / ky
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0))]
        route = [(xlo, xhi), (ylo, yhi)]
        track = [(np.minimum(v[:-1], v[1:]), np.maximum(v[:-1], v[1:])) for v in (x, y)]
        order = np.arange(len(x0))
        along_x, along_y, bx, by = np.diff(x), np.diff(y), (x1 - x0) * kx, (y1 - y0) * ky
        for rows in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // POINTS_AT_ONCE)) + 1):
            near = [np.zeros((4, 0), dtype=np.int64)]
            for k in rows:
                r, a = slice(first[k], last[k]), slice(starts[k], stops[k] - 1)
                if r.start == r.stop or a.start >= a.stop:
                    continue
                # Along the axis on which the route is longer, few of its segments are near one of the track.
                axis = int(np.ptp(ylo[r]) > np.ptp(xlo[r]))
                (lo, hi), (low, high) = route[axis], track[axis]
                order[r] = r.start + np.argsort(lo[r])
                sorted_lo = lo[order[r]]
                begin = np.searchsorted(sorted_lo, low[a] - (hi[r] - lo[r]).max())
                n = np.searchsorted(sorted_lo, high[a], "right") - begin
                i = np.flatnonzero(n > 0)
                near.append(np.stack([np.full(len(i), k), i + a.start, begin[i] + r.start, n[i]]))
            k, i, begin, n = np.concatenate(near, axis=1)
            for part in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n) // PAIRS_AT_ONCE)) + 1):
                m = n[part]
                j = order[np.repeat(begin[part] - np.cumsum(m) + m, m) + np.arange(m.sum())]
                row, t = np.repeat(k[part], m), np.repeat(i[part], m)
                met = np.flatnonzero((track[0][0][t] <= xhi[j]) & (track[0][1][t] >= xlo[j]) & (track[1][0][t] <= yhi[j]) & (track[1][1][t] >= ylo[j]))
                row, t, j = row[met], t[met], j[met]
                mx, my = kx[j], ky[j]
                t0, t1 = capsule_interval((x[t] - x0[j]) * mx, (y[t] - y0[j]) * my, along_x[t] * mx, along_y[t] * my, bx[j], by[j], radius_m)
                some = t0 <= t1
                row, at = row[some], (t - starts[row])[some]
                found.append(union(row, at + t0[some], at + t1[some]))
        k, s0, s1 = (np.concatenate(c) for c in zip(*found))
        return _by_row(k, len(starts), pa.StructArray.from_arrays([pa.array(s0), pa.array(s1)], ["s0", "s1"]))

    return F.arrow_udf(clip, _stretches("s0", "s1"))


def _near_pairs(of, X0, Y0, X1, Y1):
    """Pairs i < j of segments of one track whose boxes meet, some at a time.

    ``of``: ascending numbers of the segments' tracks.  A sweep along the axis on which each track is longer.
    """
    if not len(of):
        return
    west, east, south, north = np.minimum(X0, X1), np.maximum(X0, X1), np.minimum(Y0, Y1), np.maximum(Y0, Y1)
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    span = lambda low, high: np.maximum.reduceat(high, first) - np.minimum.reduceat(low, first)
    wide = np.repeat(span(west, east) >= span(south, north), np.diff(np.append(first, len(of))))
    lo, hi = np.where(wide, west, south), np.where(wide, east, north)
    low, high = np.where(wide, south, west), np.where(wide, north, east)
    # On the axis of the sweep each track is moved beyond the one before, so that one sweep serves them all.
    width = span(lo, hi) + 1
    apart = np.repeat(np.cumsum(width) - width - np.minimum.reduceat(lo, first), np.diff(np.append(first, len(of))))
    order = np.argsort(lo + apart, kind="stable")
    n = np.searchsorted((lo + apart)[order], (hi + apart)[order], "right") - np.arange(1, len(lo) + 1)
    total = np.cumsum(n)
    for part in np.split(np.arange(len(lo)), np.flatnonzero(np.diff(total // PAIRS_AT_ONCE)) + 1):
        m = n[part]
        p = np.repeat(part, m)
        q = p + 1 + np.arange(len(p)) - np.repeat(np.cumsum(m) - m, m)
        p, q = order[p], order[q]
        meet = (low[p] <= high[q]) & (low[q] <= high[p])
        p, q = p[meet], q[meet]
        yield np.minimum(p, q), np.maximum(p, q)


def track_meetings(x: np.ndarray, y: np.ndarray, track: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions where tracks cross, touch or retrace themselves, and the stretches [r0, r1] that retrace earlier ground.

    ``track``: ascending track numbers of the points.  Returns the tracks and the positions,
    both in order, and the tracks and the stretches.

    Orientation tests run on integer coordinates (1e-5 degree units), which makes
    collinearity exact.  Of segments between the same two points, as in laps, only
    the first is compared with others; the rest retrace it whole.
    """
    known = np.isfinite(x + y)
    X, Y = (np.copysign(np.floor(np.abs(v) * GRID_UNITS_PER_DEG + 0.5), v).astype(np.int64) for v in (np.where(known, x, 0), np.where(known, y, 0)))
    place, at = (X << 26) + Y, np.flatnonzero(known[:-1] & known[1:] & (track[:-1] == track[1:]))
    # Positions count from the first point of a track.
    nth = np.arange(len(x)) - np.searchsorted(track, track)
    one, two, of = np.minimum(place[at], place[at + 1]), np.maximum(place[at], place[at + 1]), track[at]
    order = np.lexsort((two, one, of))
    one, two, of = one[order], two[order], of[order]
    begins = np.append(True, (of[1:] != of[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1]) | (one == two)[1:])[:len(at)]
    first = np.empty(len(x), dtype=np.int64)
    first[at[order]] = at[order[np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))]]
    again, at = at[at > first[at]], at[at == first[at]]
    rows, nodes = [np.tile(track[again], 4)], [nth[first[again]], nth[first[again]] + 1, nth[again], nth[again] + 1]
    gone_rows, gone = [track[again]], [np.stack([nth[again], nth[again] + 1])]
    for i, j in _near_pairs(track[at], X[at], Y[at], X[at + 1], Y[at + 1]):
        i, j = at[i], at[j]
        side = lambda s, p: (X[s + 1] - X[s]) * (Y[p] - Y[s]) - (Y[s + 1] - Y[s]) * (X[p] - X[s])
        # Successive segments share a point; they have more in common only where the track turns back on its line.
        more = (j > i + 1) | (side(i, j + 1) == 0)
        i, j = i[more], j[more]
        d1, d2, d3, d4 = side(i, j), side(i, j + 1), side(j, i), side(j, i + 1)
        # Most segments with boxes that meet have the other one wholly on one side.
        met = (np.sign(d1) * np.sign(d2) <= 0) & (np.sign(d3) * np.sign(d4) <= 0)
        i, j, d1, d2, d3, d4 = (v[met] for v in (i, j, d1, d2, d3, d4))
        if not len(i):
            continue

        def along(s, p):
            dx, dy = X[s + 1] - X[s], Y[s + 1] - Y[s]
            return ((X[p] - X[s]) * dx + (Y[p] - Y[s]) * dy) / (dx * dx + dy * dy)

        with np.errstate(all="ignore"):
            tq0, tq1, tp0, tp1 = along(i, j), along(i, j + 1), along(j, i), along(j, i + 1)
            t_p, t_q = d3 / (d3 - d4), d1 / (d1 - d2)
        follows, line = j == i + 1, (d1 == 0) & (d2 == 0)
        of, i, j = track[i], nth[i], nth[j]
        oa, ob = np.fmax(0.0, np.fmin(tq0, tq1)), np.fmin(1.0, np.fmax(tq0, tq1))
        qa, qb = np.fmax(0.0, np.fmin(tp0, tp1)), np.fmin(1.0, np.fmax(tp0, tp1))
        over = line & (ob > oa)
        on = lambda t: (t >= 0) & (t <= 1)
        for where, positions in (
                (over, (i + oa, i + ob, j + qa, j + qb)),
                (line & (ob == oa) & ~(follows & (oa == 1)), (i + oa, j + qa)),
                ((np.sign(d1) * np.sign(d2) < 0) & (np.sign(d3) * np.sign(d4) < 0), (i + t_p, j + t_q)),
                (~line & (d1 == 0) & on(tq0) & ~(follows & (tq0 == 1)), (i + tq0, j)),
                (~line & (d2 == 0) & on(tq1), (i + tq1, j + 1)),
                (~line & (d3 == 0) & on(tp0), (i, j + tp0)),
                (~line & (d4 == 0) & on(tp1) & ~(follows & (tp1 == 0)), (i + 1, j + tp1))):
            nodes += [p[where] for p in positions]
            rows += [of[where]] * len(positions)
        gone.append(np.stack([j + qa, j + qb])[:, over])
        gone_rows.append(of[over])
    rows, nodes = np.concatenate(rows), np.concatenate(nodes).astype(float)
    order = np.lexsort((nodes, rows))
    rows, nodes = rows[order], nodes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (nodes[1:] != nodes[:-1]))[:len(rows)]
    gone_rows, gone = np.concatenate(gone_rows), np.concatenate(gone, axis=1).astype(float)
    order = np.argsort(gone_rows, kind="stable")
    return rows[new], nodes[new], gone_rows[order], gone[:, order]


def _meetings_batch(tracks: pa.Array) -> pa.Array:
    (x, y), starts, stops = _lists(tracks)
    track = np.repeat(np.arange(len(starts)), stops - starts)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros((2, 0)))]
    for rows in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // POINTS_AT_ONCE)) + 1):
        if len(rows) and stops[rows[-1]] > starts[rows[0]]:
            r = slice(starts[rows[0]], stops[rows[-1]])
            of, nodes, gone_of, gone = track_meetings(x[r], y[r], track[r] - rows[0])
            found.append((of + rows[0], nodes, gone_of + rows[0], gone))
    of, nodes, gone_of, gone = (np.concatenate(c, axis=-1) for c in zip(*found))
    return pa.StructArray.from_arrays([
        _by_row(of, len(starts), pa.array(nodes)),
        _by_row(gone_of, len(starts), pa.StructArray.from_arrays([pa.array(g) for g in gone], ["r0", "r1"]))],
        ["nodes", "removed"])


# Takes a track without repeated vertices.
meetings = F.arrow_udf(_meetings_batch, T.StructType([
    T.StructField("nodes", T.ArrayType(T.DoubleType())), T.StructField("removed", _stretches("r0", "r1"))]))
