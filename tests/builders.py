"""Builders for small test inputs. All stations, pages and readings are synthetic."""

from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow import schemas
from gaugeflow.operators.readings import filter_calendar_years, get_current_years

NOON = datetime(2021, 3, 1, 12, tzinfo=UTC)
_ids = count(1)


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def store(path: Path, schema: StructType, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def snapshot_files(folder: Path) -> dict[str, tuple[bytes, int]]:
    """Return the content and modification time of every file, for asserting that a job wrote nothing."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def entry(
    station_id: str, basin_code: str = "A", row_pos: int | None = None, **fields: object
) -> dict:
    defaults = {
        "name": "Le Ru à Évry",
        "river": "Le Ru",
        "lon": 2.5,
        "lat": 46.5,
        "x": 6e5,
        "y": 22e5,
    }
    defaults |= {
        "altitude": 210.0,
        "area": 150.0,
        "country": "FR",
        "dispo": "disponible",
    }
    row_pos = next(_ids) if row_pos is None else row_pos
    return {
        "station_id": station_id,
        "basin_code": basin_code,
        "row_pos": row_pos,
        **defaults,
        **fields,
    }


def make_reading(
    station_id: str,
    obs_date: date,
    discharge: float | None,
    day: int = 0,
    **fields: object,
) -> dict:
    fetch_metadata = {
        "reading_id": next(_ids),
        "fetched_at": NOON + timedelta(days=day),
    }
    return {
        "station_id": station_id,
        "obs_date": obs_date,
        "discharge": discharge,
        **fetch_metadata,
        **fields,
    }


def month(first_year: int, offset: int) -> date:
    return date(first_year + offset // 12, offset % 12 + 1, 15)


def series(station_id: str, values, first_year: int = 1990, day: int = 0) -> list[dict]:
    """Build one monthly reading per value, starting in January of `first_year`."""
    return [
        make_reading(station_id, month(first_year, offset), value, day)
        for offset, value in enumerate(values)
    ]


def make_year_rows(
    spark: SparkSession, values_by_station: dict[str, object], first_year: int = 1990
) -> DataFrame:
    readings = [
        row
        for station_id, values in values_by_station.items()
        for row in series(station_id, values, first_year)
    ]
    return filter_calendar_years(
        get_current_years(table(spark, schemas.GAUGE_READINGS_SCHEMA, readings))
    )


def generate_river_flows(n_stations: int, n_years: int, seed: int = 0) -> np.ndarray:
    """Generate seasonal flows, one row per station, with a shared autocorrelated weather term and independent noise."""
    rng = np.random.default_rng(seed)
    n_months = 12 * n_years
    weather = np.convolve(rng.normal(0, 0.25, n_months), 0.7 ** np.arange(24))[
        :n_months
    ]
    seasonality = 0.8 * np.cos(2 * np.pi * np.arange(n_months) / 12)
    log_scale = rng.uniform(2, 4, (n_stations, 1))
    noise = rng.normal(0, 0.12, (n_stations, n_months))
    return np.exp(log_scale + seasonality + weather + noise)


def make_ring(
    poly_id: int, vertices, piece_no: int = 0, ring_no: int = 0, codes=(6, 19)
) -> list[dict]:
    ring_fields = {
        "poly_id": poly_id,
        "wmo_reg": codes[0],
        "wmo_subreg": codes[1],
        "piece_no": piece_no,
        "ring_no": ring_no,
    }
    return [
        {**ring_fields, "seq": seq, "lon": lon, "lat": lat}
        for seq, (lon, lat) in enumerate([*vertices, vertices[0]])
    ]


def make_rectangle(
    poly_id: int,
    west: float,
    south: float,
    east: float,
    north: float,
    **ring_kwargs: object,
) -> list[dict]:
    return make_ring(
        poly_id,
        [(west, south), (east, south), (east, north), (west, north)],
        **ring_kwargs,
    )


def page(
    kind: str,
    page_key: str | None,
    html: str | None,
    page_id: int | None = None,
    hour: int = 0,
) -> dict:
    fetch_metadata = {
        "page_id": next(_ids) if page_id is None else page_id,
        "fetched_at": NOON + timedelta(hours=hour),
    }
    return {"kind": kind, "page_key": page_key, "html": html, **fetch_metadata}


def document(content: str) -> str:
    footer = (
        '<div id="foot"><p>a<br>b<br>c</p><table><tr><th>end</th></tr></table></div>'
    )
    body = f'<div><div id="menu">m</div><div class="c" id="content">{content}</div>{footer}</div>'
    return f"<html><body>{body}</body></html>"


def search_html(**basins: str) -> str:
    options = "".join(
        f'<option value="{code}">{name}</option>' for code, name in basins.items()
    )
    select = f'<select name="bassin_hydrographique"><option value="">All</option>{options}</select>'
    return document(f"<form>{select}</form>")


def listing_html(*stations: str | tuple[str, str, str]) -> str:
    """Build a listing page. Each station is either a code or a (code, name, availability) tuple."""
    records = [
        (station, "Le Ru à Évry", "disponible") if isinstance(station, str) else station
        for station in stations
    ]
    rows = "".join(
        f'<tr><td id="{code}"></td><td>{name}</td><td></td><td></td><td>{dispo}</td></tr>'
        for code, name, dispo in records
    )
    return document(
        f"<form><table><tr><td>x</td></tr></table><table><tr><th>h</th></tr>{rows}</table></form>"
    )


def sheet_html(
    x="600000", y="2200000", river="Le Ru", altitude="210 m", area="1 250 km²"
) -> str:
    details = f"<p><b>Code</b> : c<br><b>Type</b> : t<br><b>Eau</b> : {river}</p>"
    details += f"<p><b>Altitude</b> : {altitude}<br><b>Surface</b> : {area}</p>"
    location = f"<h3>Localisation</h3><table><tr><td></td><td>{x}</td><td>{y}</td></tr></table>"
    return document(
        f"<div></div><div><div><p>x</p></div></div><div><div>{details}</div><div>{location}</div></div>"
    )


def grid_html(*years: tuple[object, list]) -> str:
    def render_cell(value: object) -> str:
        return (
            "<td>"
            + '<input type="hidden" value="0">' * 5
            + f'<input value="{value}" type="submit"></td><td></td>'
        )

    rows = "".join(
        f"<tr><td></td><td>{year}</td>{''.join(map(render_cell, values))}{render_cell(99)}</tr>"
        for year, values in years
    )
    return document(
        f"<div></div><div><table></table></div><div><table><tr></tr><tr></tr>{rows}</table></div>"
    )
