"""Grid keys that turn distance predicates into equi-joins.

A segment is keyed by every grid cell that its neighbourhood of ``pad_m``
metres touches.  Long segments are cut into cell-sized pieces first, so the
number of keys grows with a segment's length, not with its bounding box.
Two segments within ``pad_m`` of each other share at least one cell when one
side is padded and the other is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcover.functions.geodesy import MAX_M_PER_DEG_LON_EQ, MIN_M_PER_DEG_LAT

# Default cell edge in degrees: about 1.1 km north-south.
CELL_DEG = 0.01

_CY_OFFSET = 1 << 21
_CX_SCALE = 1 << 22


def cell_key(cx: Column, cy: Column) -> Column:
    return cx * _CX_SCALE + (cy + _CY_OFFSET)


def with_segment_cells(df: DataFrame, out: str, pad_m: float, cell_deg: float | str = CELL_DEG,
                       x0: str = "x0", y0: str = "y0", x1: str = "x1", y1: str = "y1") -> DataFrame:
    """Add column ``out``: cell keys covering each segment padded by ``pad_m`` metres.

    ``cell_deg`` may name a column with the cell edge; keys then only compare
    among rows with the same edge.
    """
    pad_lat = pad_m / MIN_M_PER_DEG_LAT
    cols = [f"`{c}`" for c in df.columns]
    df = df.selectExpr(
        *cols,
        f"cast(greatest(1, ceil(greatest(abs({x1} - {x0}), abs({y1} - {y0})) / {cell_deg})) as int) AS _ck",
        f"{pad_m!r} / ({MAX_M_PER_DEG_LON_EQ} * cos(radians(least(89.0, greatest(abs({y0}), abs({y1})) + {pad_lat!r})))) AS _cpl")
    df = df.selectExpr("*", f"({x1} - {x0}) / _ck AS _csx", f"({y1} - {y0}) / _ck AS _csy")
    xa, ya = f"({x0} + _csx * i)", f"({y0} + _csy * i)"
    cells = f"""array_distinct(flatten(transform(sequence(0, _ck - 1), i -> flatten(transform(
        sequence(floor(({xa} + least(_csx, 0.0) - _cpl) / {cell_deg}), floor(({xa} + greatest(_csx, 0.0) + _cpl) / {cell_deg})),
        cx -> transform(
          sequence(floor(({ya} + least(_csy, 0.0) - {pad_lat!r}) / {cell_deg}), floor(({ya} + greatest(_csy, 0.0) + {pad_lat!r}) / {cell_deg})),
          cy -> cx * {_CX_SCALE} + (cy + {_CY_OFFSET})))))))"""
    # Short segments (the usual case) touch at most 2 x 2 cells: their keys
    # are the four corner cells of the padded box, with no lambda to run.
    lo_x = f"floor(({x0} + least(_csx * _ck, 0.0) - _cpl) / {cell_deg})"
    hi_x = f"floor(({x0} + greatest(_csx * _ck, 0.0) + _cpl) / {cell_deg})"
    lo_y = f"floor((least({y0}, {y1}) - {pad_lat!r}) / {cell_deg})"
    hi_y = f"floor((greatest({y0}, {y1}) + {pad_lat!r}) / {cell_deg})"

    def key(cx, cy):
        return f"{cx} * {_CX_SCALE} + ({cy} + {_CY_OFFSET})"

    corners = (f"array_distinct(array({key(lo_x, lo_y)}, {key(lo_x, hi_y)}, "
               f"{key(hi_x, lo_y)}, {key(hi_x, hi_y)}))")
    small = f"({hi_x} - {lo_x} <= 1 AND {hi_y} - {lo_y} <= 1)"
    return df.selectExpr(*cols, f"CASE WHEN {small} THEN {corners} ELSE {cells} END AS {out}")


def with_padded_bbox(df: DataFrame, prefix: str, pad_m: float,
                     x0: str = "x0", y0: str = "y0", x1: str = "x1", y1: str = "y1") -> DataFrame:
    """Add ``{prefix}xlo``, ``xhi``, ``ylo``, ``yhi``: the segment's box padded by ``pad_m`` metres.

    Comparing two boxes is far cheaper than the exact geometry, so grid
    joins test box overlap first and compute exact distances only for
    pairs that pass.
    """
    pad_lat = pad_m / MIN_M_PER_DEG_LAT
    pad_lon = (f"{pad_m!r} / ({MAX_M_PER_DEG_LON_EQ} * cos(radians(least(89.0, "
               f"greatest(abs({y0}), abs({y1})) + {pad_lat!r}))))")
    return df.selectExpr(
        "*", f"least({x0}, {x1}) - {pad_lon} AS {prefix}xlo", f"greatest({x0}, {x1}) + {pad_lon} AS {prefix}xhi",
        f"least({y0}, {y1}) - {pad_lat!r} AS {prefix}ylo", f"greatest({y0}, {y1}) + {pad_lat!r} AS {prefix}yhi")


def boxes_overlap(a: str, b: str) -> Column:
    """Join condition: boxes with column prefixes ``a`` and ``b`` overlap."""
    return F.expr(f"{a}xlo <= {b}xhi AND {b}xlo <= {a}xhi AND {a}ylo <= {b}yhi AND {b}ylo <= {a}yhi")


def point_cells(x: str, y: str, pad_deg: str, cell_deg: float = CELL_DEG) -> Column:
    """Cells of a box of half-width ``pad_deg`` (SQL text, degrees) around a point."""
    lo_x, hi_x = f"floor(({x} - {pad_deg}) / {cell_deg})", f"floor(({x} + {pad_deg}) / {cell_deg})"
    lo_y, hi_y = f"floor(({y} - {pad_deg}) / {cell_deg})", f"floor(({y} + {pad_deg}) / {cell_deg})"
    # A box smaller than a cell (the usual case) touches only the cells of its corners.
    corners = ", ".join(f"{cx} * {_CX_SCALE} + ({cy} + {_CY_OFFSET})" for cx in (lo_x, hi_x) for cy in (lo_y, hi_y))
    return F.expr(f"""CASE WHEN {hi_x} - {lo_x} <= 1 AND {hi_y} - {lo_y} <= 1 THEN array_distinct(array({corners}))
        ELSE flatten(transform(sequence({lo_x}, {hi_x}), cx -> transform(sequence({lo_y}, {hi_y}),
                     cy -> cx * {_CX_SCALE} + (cy + {_CY_OFFSET})))) END""")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` with a broadcast hint if it is counted to have at most ``max_rows`` rows.

    Routes are few, so joins with them then leave the large side where it is.
    A larger table is joined by a shuffle, whatever size Spark expects it to have.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df.hint("merge")


def join_routes(rows: DataFrame, routes: DataFrame, keys: list[str], max_rows: int = 100_000) -> DataFrame:
    """``rows`` joined on ``keys`` with a table about routes, which is broadcast if it has at most ``max_rows`` rows.

    The keys are joined by one hash and then compared.  Spark keeps a broadcast
    table under a single long key in little memory; under text or several keys it
    takes at least 64 MB in the driver and in every executor, however few its rows.
    """
    hashed = F.xxhash64(*keys).alias("_key")
    others = [F.col(c).alias(f"_{c}" if c in keys else c) for c in routes.columns]
    joined = rows.select("*", hashed).join(broadcast_if_small(routes.select(hashed, *others), max_rows), "_key")
    # Written as an equality, this would be taken for a key of the join.
    for k in keys:
        joined = joined.where((F.col(k) >= F.col(f"_{k}")) & (F.col(k) <= F.col(f"_{k}")))
    return joined.drop("_key", *(f"_{k}" for k in keys))
