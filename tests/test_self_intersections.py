"""Cutting tracks where they meet themselves, against exact arithmetic over all pairs of segments."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailcover.functions.clipping import track_meetings
from trailcover.operators.corridor import cut_pieces, self_nodes


def meeting(a, b, c, d) -> list:
    """Positions on ab and on cd of the ends of what the two segments share."""
    minus = lambda p, q: (p[0] - q[0], p[1] - q[1])
    cross = lambda p, q: p[0] * q[1] - p[1] * q[0]
    r, s, w = minus(b, a), minus(d, c), minus(c, a)
    if cross(r, s):
        t, u = Fraction(cross(w, s), cross(r, s)), Fraction(cross(w, r), cross(r, s))
        return [(t, u)] if 0 <= t <= 1 and 0 <= u <= 1 else []
    if cross(w, r):
        return []
    at = lambda p: Fraction(sum(x * y for x, y in zip(minus(p, a), r)), r[0] ** 2 + r[1] ** 2)
    low, high = max(0, min(at(c), at(d))), min(1, max(at(c), at(d)))
    return [(t, (t - at(c)) / (at(d) - at(c))) for t in sorted({low, high})] if low <= high else []


def pieces(track) -> list:
    last = len(track) - 1
    cuts, removed = {Fraction(0), Fraction(last)}, []
    for j in range(last):
        for i in range(j):
            shared = meeting(track[i], track[i + 1], track[j], track[j + 1])
            if len(shared) == 1 and j == i + 1 and shared[0] == (1, 0):
                continue
            cuts |= {i + t for t, _ in shared} | {j + u for _, u in shared}
            if len(shared) == 2:
                removed.append(sorted(j + u for _, u in shared))
    cuts = sorted(cuts)
    return [(float(a), float(b)) for a, b in zip(cuts, cuts[1:]) if not any(x <= a and b <= y for x, y in removed)]


def found(spark, tracks) -> dict:
    rows = [(k, i, *(v * 1e-5 for v in (*a, *b))) for k, t in enumerate(tracks) for i, (a, b) in enumerate(zip(t, t[1:]))]
    segments = spark.createDataFrame(rows, "activity_id long, seg_idx int, x0 double, y0 double, x1 double, y1 double")
    nodes, removed = self_nodes(segments)
    runs = segments.groupBy("activity_id").agg(F.lit("r").alias("route_id"), F.lit(0.0).alias("s0"), (F.max("seg_idx") + 1.0).alias("s1"))
    result = {k: [] for k in range(len(tracks))}
    for r in cut_pieces(runs, nodes, removed).orderBy("activity_id", "a").collect():
        if r.b - r.a > 1e-9:
            result[r.activity_id].append((r.a, r.b))
    return result


def test_random_tracks(spark):
    pick = random.Random(5)
    tracks = []
    for k in range(120):
        # Few places, far apart or near, so that tracks often touch, cross and retrace themselves.
        size, step, track = pick.choice([2, 3, 6]), pick.choice([3, 40, 700]), [(0, 0)]
        while len(track) < 20:
            place = (pick.randint(0, size) * step, pick.randint(0, size) * step)
            if place != track[-1]:
                track.append(place)
        tracks.append(track)
    got = found(spark, tracks)
    for k, track in enumerate(tracks):
        want = pieces(track)
        assert len(got[k]) == len(want), track
        assert [x for p in got[k] for x in p] == pytest.approx([x for p in want for x in p], abs=1e-9), track


def test_dense_track_in_one_cell(spark):
    """10,000 points to and fro within a kilometre, and a hundred laps of the same ground."""
    rows = [[(x, 9 * y) for x in range(0, 900, 9)][::1 if y % 2 else -1] for y in range(100)]
    lap = [(x, 0) for x in range(0, 500, 10)] + [(x, 300) for x in range(490, 0, -10)]
    got = found(spark, [[p for row in rows for p in row], lap * 100])
    assert got[0] == [(0.0, 9999.0)]
    assert got[1] == [(float(i), i + 1.0) for i in range(len(lap))]


def test_tracks_of_a_batch_do_not_meet_each_other():
    """All tracks of a batch are searched together; each has only its own meetings, at its own positions."""
    pick = np.random.default_rng(5)
    sizes = [40, 1, 3, 200, 2, 90]
    lines = [pick.integers(0, 12, (2, n)) / 1e4 for n in sizes]
    of, nodes, gone_of, gone = track_meetings(*np.concatenate(lines, axis=1), np.repeat(np.arange(len(sizes)), sizes))
    for k, line in enumerate(lines):
        _, own, _, own_gone = track_meetings(*line, np.zeros(sizes[k], dtype=int))
        assert np.array_equal(nodes[of == k], own)
        assert sorted(map(tuple, gone[:, gone_of == k].T)) == sorted(map(tuple, own_gone.T))
    assert len(nodes) > 100 and gone.shape[1] > 0
