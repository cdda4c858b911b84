"""Coordinate conversion from the French Lambert grids to WGS84 longitude and latitude.

The inverse conic projection follows Snyder, "Map Projections: A Working Manual" (1987), and the
geocentric-to-geodetic conversion follows Bowring (1976).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown


@dataclass(frozen=True)
class Ellipsoid:
    major_axis: float
    minor_axis: float

    @property
    def e2(self) -> float:
        """The squared eccentricity."""
        return 1 - (self.minor_axis / self.major_axis) ** 2

    def parallel_radius(self, latitude: float) -> float:
        phi = math.radians(latitude)
        return (
            self.major_axis
            * math.cos(phi)
            / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)
        )

    def isometric_latitude(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        e = math.sqrt(self.e2)
        return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)


WGS84 = Ellipsoid(6378137.0, 6356752.314245)
GRS80 = Ellipsoid(6378137.0, 6356752.314140)
CLARKE_1880_IGN = Ellipsoid(6378249.2, 6356515.0)


@dataclass(frozen=True)
class LambertGrid:
    """A Lambert conformal conic grid in the northern hemisphere, with angles in degrees."""

    ellipsoid: Ellipsoid
    origin_lon: float
    origin_lat: float
    standard_parallels: tuple[float, float]
    false_easting: float
    false_northing: float
    scale: float = 1.0
    shift_to_wgs84: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @property
    def cone_constant(self) -> float:
        south, north = self.standard_parallels
        if south == north:
            return math.sin(math.radians(south))
        ellipsoid = self.ellipsoid
        log_radius_ratio = math.log(
            ellipsoid.parallel_radius(south) / ellipsoid.parallel_radius(north)
        )
        return log_radius_ratio / (
            ellipsoid.isometric_latitude(north) - ellipsoid.isometric_latitude(south)
        )

    def distance_to_pole(self, latitude: float) -> float:
        """Return the radius, in grid metres, of the projected parallel at `latitude`."""
        ellipsoid = self.ellipsoid
        n = self.cone_constant
        standard_lat = self.standard_parallels[0]
        isometric_delta = ellipsoid.isometric_latitude(
            latitude
        ) - ellipsoid.isometric_latitude(standard_lat)
        return (
            self.scale
            * ellipsoid.parallel_radius(standard_lat)
            / n
            * math.exp(-n * isometric_delta)
        )


# EPSG:27572 is the grid used by the station sheets; EPSG:2154 is the newer national grid.
LAMBERT_II_EXTENDED = LambertGrid(
    CLARKE_1880_IGN,
    2.33722917,
    46.8,
    (46.8, 46.8),
    600_000.0,
    2_200_000.0,
    0.99987742,
    (-168.0, -60.0, 320.0),
)
LAMBERT_93 = LambertGrid(GRS80, 3.0, 46.5, (44.0, 49.0), 700_000.0, 6_600_000.0)
GRIDS_BY_EPSG = {27572: LAMBERT_II_EXTENDED, 2154: LAMBERT_93}


def _double_literal(value: float) -> str:
    return f"({value!r}D)"


def _to_geocentric(grid: LambertGrid, x_col: str, y_col: str) -> list[dict[str, str]]:
    """Return the SQL steps that convert grid metres to WGS84 geocentric metres `_gx`, `_gy` and `_gz`."""
    e2 = grid.ellipsoid.e2
    n = _double_literal(grid.cone_constant)
    pole_northing = _double_literal(
        grid.false_northing + grid.distance_to_pole(grid.origin_lat)
    )
    equator_radius = _double_literal(grid.distance_to_pole(0.0))
    coefficients = (
        e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360,
        7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
        7 * e2**3 / 120 + 81 * e2**4 / 1120,
        4279 * e2**4 / 161280,
    )
    lat_correction = " + ".join(
        f"{_double_literal(c)} * sin({2 * k} * _chi)"
        for k, c in enumerate(coefficients, 1)
    )
    dx, dy, dz = map(_double_literal, grid.shift_to_wgs84)
    return [
        {
            "_east": f"`{x_col}` - {_double_literal(grid.false_easting)}",
            "_south": f"{pole_northing} - `{y_col}`",
        },
        {
            "_lambda": f"radians({_double_literal(grid.origin_lon)}) + atan2(_east, _south) / {n}",
            "_chi": f"pi() / 2 - 2 * atan(pow(hypot(_east, _south) / {equator_radius}, 1 / {n}))",
        },
        {"_phi": f"_chi + {lat_correction}"},
        {
            "_normal": f"{_double_literal(grid.ellipsoid.major_axis)} / sqrt(1 - {_double_literal(e2)} * pow(sin(_phi), 2))"
        },
        {
            "_gx": f"_normal * cos(_phi) * cos(_lambda) + {dx}",
            "_gy": f"_normal * cos(_phi) * sin(_lambda) + {dy}",
            "_gz": f"_normal * {_double_literal(1 - e2)} * sin(_phi) + {dz}",
        },
    ]


def with_lon_lat(
    df: DataFrame,
    grid: LambertGrid = LAMBERT_II_EXTENDED,
    source: tuple[str, str] = ("x", "y"),
    target: tuple[str, str] = ("lon", "lat"),
) -> DataFrame:
    """Add WGS84 longitude and latitude, in degrees, from `grid` coordinates. Inputs are not range-checked."""
    major = WGS84.major_axis
    minor = WGS84.minor_axis
    e2 = WGS84.e2
    steps = [
        *_to_geocentric(grid, *source),
        {"_off_axis": "hypot(_gx, _gy)"},
        {
            "_beta": f"atan2(_gz * {_double_literal(major)}, _off_axis * {_double_literal(minor)})"
        },
    ]
    staged_df = df
    for step in steps:
        staged_df = staged_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in step.items())
        )
    numerator = f"_gz + {_double_literal(e2 * major**2 / minor)} * pow(sin(_beta), 3)"
    denominator = f"_off_axis - {_double_literal(e2 * major)} * pow(cos(_beta), 3)"
    lon_lat_cols = F.expr("degrees(atan2(_gy, _gx))"), F.expr(
        f"degrees(atan2({numerator}, {denominator}))"
    )
    return with_columns_no_pushdown(
        staged_df, **dict(zip(target, lon_lat_cols))
    ).select(*df.columns, *target)


def with_grid_position(
    df: DataFrame,
    source: tuple[str, str],
    target: tuple[str, str],
    grid: LambertGrid = LAMBERT_II_EXTENDED,
) -> DataFrame:
    """Add `grid` coordinates from WGS84 degrees. This inverts `with_lon_lat` to within a centimetre.

    The datum shift is nearly constant over such short distances, so one correction step is enough: project
    without the shift, then subtract the round-trip error from the input and project again.
    """
    n = grid.cone_constant
    e = math.sqrt(grid.ellipsoid.e2)
    pole_northing = grid.false_northing + grid.distance_to_pole(grid.origin_lat)

    def project(lon: Column, lat: Column) -> dict[str, Column]:
        sin_lat = F.sin(F.radians(lat))
        angle = n * F.radians(lon - grid.origin_lon)
        radius = grid.distance_to_pole(0.0) * F.exp(
            -n * (F.atanh(sin_lat) - e * F.atanh(e * sin_lat))
        )
        return dict(
            zip(
                target,
                (
                    grid.false_easting + radius * F.sin(angle),
                    pole_northing - radius * F.cos(angle),
                ),
            )
        )

    lon, lat = map(F.col, source)
    round_trip_df = with_lon_lat(
        df.withColumns(project(lon, lat)), grid, target, ("_lon", "_lat")
    )
    return round_trip_df.withColumns(
        project(2 * lon - F.col("_lon"), 2 * lat - F.col("_lat"))
    ).drop("_lon", "_lat")
