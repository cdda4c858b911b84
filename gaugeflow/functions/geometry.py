"""Planar geometry helpers. A point is a pair of SQL expressions, such as ("lon", "lat").

Formulas are written as SQL strings, which stay close to the mathematical notation and are sent to Spark in one call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import Bounds

Point = tuple[str, str]

# Cell indices are clamped to this magnitude, well within the range of a long.
_MAX_CELL_INDEX = 1e18
_Z_ORDER_GRID_SIZE = 2**31


def is_outside(lon: Column, lat: Column, bounds: Bounds) -> Column:
    """Check whether either coordinate is out of bounds. A null coordinate is ignored; the other is still checked."""
    out_of_bounds = (
        (lon < bounds.west)
        | (lon > bounds.east)
        | (lat < bounds.south)
        | (lat > bounds.north)
    )
    return F.coalesce(out_of_bounds, F.lit(False))


def _vector(start: Point, end: Point) -> Point:
    return f"({end[0]} - {start[0]})", f"({end[1]} - {start[1]})"


def _dot(u: Point, v: Point) -> str:
    return f"({u[0]} * {v[0]} + {u[1]} * {v[1]})"


def _cross(u: Point, v: Point) -> str:
    """Return the 2D cross product: positive if v points left of u, negative if right, 0 if collinear."""
    return f"({u[0]} * {v[1]} - {u[1]} * {v[0]})"


def _length(v: Point) -> str:
    """Return the Euclidean norm. Exact squares preserve ties for whole-metre coordinates; use `hypot` on overflow."""
    return (
        f"if({_dot(v, v)} < double('inf'), sqrt({_dot(v, v)}), hypot({v[0]}, {v[1]}))"
    )


def distance(a: Point, b: Point) -> Column:
    return F.expr(_length(_vector(a, b)))


def box_distance(p: Point, low: Point, high: Point) -> Column:
    """Return the distance from a point to an axis-aligned box, or 0 if the point is inside it."""
    dx, dy = (
        f"greatest({below}, {above}, 0D)"
        for below, above in zip(_vector(p, low), _vector(high, p))
    )
    return F.expr(_length((dx, dy)))


def segment_distance(p: Point, start: Point, end: Point) -> Column:
    """Return the shortest distance from a point to a segment. Zero-length segments are supported."""
    segment = _vector(start, end)
    to_point = _vector(start, p)
    return F.expr(
        f"""CASE WHEN {_dot(segment, to_point)} <= 0 THEN {_length(to_point)}
                 WHEN {_dot(segment, to_point)} >= {_dot(segment, segment)} THEN {_length(_vector(end, p))}
                 ELSE try_divide(abs({_cross(segment, to_point)}), sqrt({_dot(segment, segment)})) END"""
    )


def is_on_segment(p: Point, start: Point, end: Point) -> Column:
    is_collinear = f"{_cross(_vector(start, end), _vector(start, p))} = 0"
    return F.expr(f"{is_collinear} AND {_dot(_vector(p, start), _vector(p, end))} <= 0")


def ray_crosses(p: Point, lower: Point, upper: Point) -> Column:
    """Check whether a ray cast east from the point crosses a segment. Only the lower endpoint is inclusive."""
    is_west_of_segment = f"{_cross(_vector(lower, upper), _vector(lower, p))} > 0"
    return F.expr(
        f"{lower[1]} <= {p[1]} AND {p[1]} < {upper[1]} AND {is_west_of_segment}"
    )


def _cell_index_sql(coordinate: str, cell_size: str | float) -> str:
    return f"floor(greatest(least(({coordinate}) / double({cell_size}), {_MAX_CELL_INDEX}), -{_MAX_CELL_INDEX}))"


def grid_cell_index(coordinate: str, cell_size: str | float) -> Column:
    """Return the grid cell index along one axis. It is monotonically non-decreasing in the coordinate."""
    return F.expr(_cell_index_sql(coordinate, cell_size))


def explode_box_cells(low: Point, high: Point, cell_size: str | float) -> list[Column]:
    """Return `cell_x` and `cell_y` generators that explode a row into one row per grid cell the box intersects."""
    return [
        F.expr(
            f"explode(sequence({_cell_index_sql(start, cell_size)}, {_cell_index_sql(end, cell_size)})) AS cell_{axis}"
        )
        for axis, start, end in zip("xy", low, high)
    ]


def bounding_box_around(p: Point, radius: str | float) -> tuple[Point, Point]:
    return (f"{p[0]} - {radius}", f"{p[1]} - {radius}"), (
        f"{p[0]} + {radius}",
        f"{p[1]} + {radius}",
    )


def z_order_key(p: Point) -> Column:
    """Return a Z-order (Morton) sort key that tends to preserve spatial locality at both metre and micron scales."""

    def spread_bits(expr: str) -> str:
        # Parsing the binary digits as base 4 inserts a zero bit between adjacent bits.
        return f"bigint(conv(bin(bigint(greatest(least({expr}, {_Z_ORDER_GRID_SIZE - 1}), 0))), 4, 10))"

    int_x, int_y = (spread_bits(f"{coord} + {_Z_ORDER_GRID_SIZE // 2}") for coord in p)
    frac_x, frac_y = (
        spread_bits(f"pmod({coord}, 1) * {_Z_ORDER_GRID_SIZE}") for coord in p
    )
    return F.expr(f"struct(2 * {int_x} + {int_y}, 2 * {frac_x} + {frac_y})")
