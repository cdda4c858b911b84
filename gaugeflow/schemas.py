"""Explicit schemas for the input tables and files. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Composite key of a catalog entry (one record of a basin file). A station code may have entries in several basins.
ENTRY_KEY = ["basin_code", "row_pos"]

PORTAL_PAGES_SCHEMA = record(
    page_id=LONG, kind=TEXT, page_key=TEXT, fetched_at=TIMESTAMP, html=TEXT
)

ARCHIVE_FILES_SCHEMA = record(file_path=TEXT, modified_at=TIMESTAMP, file_text=TEXT)

INVALID_CODES_SCHEMA = record(directory=TEXT, code=TEXT)

# The fields of a basin file, in file order.
CATALOG_RECORD_SCHEMA = record(
    station_id=TEXT,
    name=TEXT,
    lon=DOUBLE,
    lat=DOUBLE,
    x=DOUBLE,
    y=DOUBLE,
    river=TEXT,
    altitude=DOUBLE,
    area=DOUBLE,
    country=TEXT,
    dispo=TEXT,
)

GAUGE_STATIONS_SCHEMA = StructType(
    [*record(basin_code=TEXT, row_pos=LONG), *CATALOG_RECORD_SCHEMA]
)

GAUGE_READINGS_SCHEMA = record(
    reading_id=LONG,
    station_id=TEXT,
    obs_date=DATE,
    discharge=DOUBLE,
    fetched_at=TIMESTAMP,
)

DISCHARGE_SCHEMA = record(station_id=TEXT, obs_date=DATE, discharge=DOUBLE)

DENIED_STATIONS_SCHEMA = record(station_id=TEXT, reason=TEXT)

REGION_VERTICES_SCHEMA = record(
    poly_id=LONG,
    wmo_reg=INT,
    wmo_subreg=INT,
    piece_no=INT,
    ring_no=INT,
    seq=INT,
    lon=DOUBLE,
    lat=DOUBLE,
)

TEMPLATE_VARIABLES_SCHEMA = record(
    var_name=TEXT,
    var_pos=INT,
    dtype=TEXT,
    dims=ArrayType(TEXT),
    attrs=ArrayType(record(attr_name=TEXT, attr_value=TEXT)),
)
