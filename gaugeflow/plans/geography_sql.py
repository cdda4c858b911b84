"""DuckDB SQL for the geospatial queries."""

from gaugeflow.plans.shared_sql import (
    ENTRIES_CTES,
    LAMBERT_93,
    REGION_LAYER_CTES,
    OUT_OF_BOUNDS_PREDICATE,
    lambert_to_degrees_cte,
    located,
)

PREPARE_REGIONS = f"""
WITH {REGION_LAYER_CTES}
SELECT poly_id, codes.wmo_reg, codes.wmo_subreg, codes.wmo_reg * 100 + codes.wmo_subreg AS region_code,
       count(DISTINCT piece_no)::INT AS n_pieces,
       (count(DISTINCT (piece_no, ring_no)) FILTER (ring_no != 0))::INT AS n_holes,
       (count(*) FILTER (x1 != x2 OR y1 != y2))::INT AS n_edges,
       sum(if(ring_no = 0, sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2), 0)) AS exterior_length,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM edges JOIN codes USING (poly_id) GROUP BY ALL
"""

STATIONS_IN_POLYGONS = f"""
WITH {ENTRIES_CTES}, {located("entries")}
SELECT basin_code, row_pos, station_id, poly_id,
       (count(*) OVER entry)::INT AS n_containing, poly_id = min(poly_id) OVER entry AS is_first
FROM entries JOIN inside USING (lon, lat) WINDOW entry AS (PARTITION BY basin_code, row_pos)
"""

NEAREST_POLYGON = f"""
WITH {ENTRIES_CTES}, {located("entries")}
SELECT basin_code, row_pos, station_id, poly_id, distance_deg FROM entries JOIN nearest USING (lon, lat)
"""

ASSIGN_REGION = f"""
WITH {ENTRIES_CTES}, {located("entries")}
SELECT basin_code, row_pos, station_id, match_kind, poly_id, wmo_reg, wmo_subreg, distance_deg FROM located
"""

NEAREST_STATIONS = f"""
WITH {ENTRIES_CTES},
closest AS (
    SELECT a.station_id,
           min(struct_pack(gap := sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2), id := b.station_id), 3) AS three
    FROM stations a JOIN stations b ON a.station_id != b.station_id
    WHERE a.x + a.y + b.x + b.y IS NOT NULL GROUP BY ALL
)
SELECT station_id, place::INT AS neighbour_rank, other.id AS neighbour_id, other.gap AS distance_m
FROM closest, unnest(three) WITH ORDINALITY AS ranked(other, place)
"""

COORDINATE_OUTLIERS = f"""
WITH {ENTRIES_CTES}
SELECT basin_code, row_pos, station_id, axis, coordinate,
       median(coordinate) OVER (PARTITION BY basin_code, axis) AS basin_median, coordinate / basin_median AS ratio
FROM (UNPIVOT entries ON x, y INTO NAME axis VALUE coordinate)
QUALIFY basin_median > 0 AND (coordinate > 2 * basin_median OR coordinate < basin_median / 2)
"""


def _delete_digit_sql(number: str) -> str:
    digits = f"{number}::BIGINT::VARCHAR"
    return f"CASE WHEN i <= len({digits}) THEN (substr({digits}, 1, i - 1) || substr({digits}, i + 1))::DOUBLE END"


SUGGEST_COORDINATE_FIXES = f"""
WITH {ENTRIES_CTES},
suspects AS (
    FROM entries, range(1, 10) AS digits(i)
    WHERE {OUT_OF_BOUNDS_PREDICATE} AND x = floor(x) AND y = floor(y)
      AND x BETWEEN 10 AND 999999999 AND y BETWEEN 10 AND 999999999
),
candidates AS (
    SELECT basin_code, row_pos, station_id, {_delete_digit_sql("x")} AS x, y FROM suspects
    UNION SELECT basin_code, row_pos, station_id, x, {_delete_digit_sql("y")} FROM suspects
),
{lambert_to_degrees_cte("candidates")},
centres AS (SELECT basin_code, median(x) AS centre_x, median(y) AS centre_y FROM entries GROUP BY ALL)
SELECT basin_code, row_pos, station_id,
       (row_number() OVER (PARTITION BY basin_code, row_pos ORDER BY distance_m, x, y))::INT AS fix_rank,
       x AS new_x, y AS new_y, lon AS new_lon, lat AS new_lat, distance_m
FROM (
    SELECT *, sqrt((x - centre_x) ** 2 + (y - centre_y) ** 2) AS distance_m
    FROM candidates JOIN degrees USING (x, y) JOIN centres USING (basin_code) WHERE NOT {OUT_OF_BOUNDS_PREDICATE}
)
"""

RELOCATE_OTHER_PROJECTION = f"""
WITH misread AS (
    SELECT basin_code, row_pos, station_id, x, y FROM gauge_stations
    WHERE x BETWEEN 0 AND 1300000 AND y BETWEEN 6000000 AND 7200000
),
{lambert_to_degrees_cte("misread", LAMBERT_93)}
SELECT misread.*, lon AS new_lon, lat AS new_lat FROM misread JOIN degrees USING (x, y)
"""

DIAGNOSE_POSITIONS = f"""
WITH {ENTRIES_CTES}, {lambert_to_degrees_cte("entries")}
SELECT basin_code, row_pos, station_id, x, y, lon, lat,
       CASE WHEN x + y IS NULL THEN 'x_y_missing'
            WHEN x BETWEEN 0 AND 1300000 AND y BETWEEN 6000000 AND 7200000 THEN 'other_grid'
            WHEN y BETWEEN 0 AND 1300000 AND x BETWEEN 1600000 AND 2800000 THEN 'x_y_swapped'
            WHEN NOT (x BETWEEN 0 AND 1300000 AND y BETWEEN 1600000 AND 2800000) THEN 'off_grid'
            WHEN lon + lat IS NULL THEN 'lon_lat_missing'
            WHEN sqrt((lat - east) ** 2 + (lon - north) ** 2) <= 0.001 THEN 'lon_lat_swapped'
            WHEN sqrt((lon - east) ** 2 + (lat - north) ** 2) > 0.001 THEN 'lon_lat_elsewhere' END AS fault,
       NOT {OUT_OF_BOUNDS_PREDICATE} AS passes_screening
FROM entries LEFT JOIN degrees AS converted(x, y, east, north) USING (x, y) WHERE fault IS NOT NULL
"""
