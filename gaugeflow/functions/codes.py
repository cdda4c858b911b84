"""Hydrological region codes and the station numbers derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUBREGIONS_PER_REGION = 100
_SERIALS_PER_CODE = 10_000
_FIRST_SERIAL = 9998


def region_code(region: Column, subregion: Column) -> Column:
    """Combine a region and subregion into one code, e.g. region 3 and subregion 19 give 319."""
    return region * _SUBREGIONS_PER_REGION + subregion


def split_region_code(code: Column) -> tuple[Column, Column]:
    """Split a code into (region, subregion). A subregion above 99 will have overflowed into the region."""
    return F.floor(code / _SUBREGIONS_PER_REGION).cast("int"), F.pmod(
        code, _SUBREGIONS_PER_REGION
    )


def compute_station_number(code: Column, position: Column) -> Column:
    """Compute a station number from its region code and zero-based `position` within that code.

    Serials are assigned in descending order. Once they are exhausted the result is null, so it never
    overlaps the range of another code.
    """
    serial = _FIRST_SERIAL - position
    return F.when(serial >= 0, code.cast("long") * _SERIALS_PER_CODE + serial)
