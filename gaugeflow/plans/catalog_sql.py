"""DuckDB SQL reference implementations of the catalog queries."""

from gaugeflow.plans.shared_sql import (
    ENTRIES_CTES,
    OUT_OF_BOUNDS_PREDICATE,
    PAGES_CTES,
    PLACE_NAME_EXPR,
    READINGS_CTES,
    SCREENING_CTES,
    label,
)

CLASSIFY_STATIONS = f"WITH {SCREENING_CTES} SELECT basin_code, row_pos, station_id, n_valid, status FROM classified"

SCREENING_REPORT = f"""
WITH {SCREENING_CTES}, {PAGES_CTES}
SELECT basin_code IS NULL AS is_total, coalesce(basin_code, 'ALL') AS basin_code, basin_name,
       counts.* EXCLUDE (basin_code)
FROM (
    SELECT basin_code, count(*) AS n_entries, count(*) FILTER (status = 'small_area') AS n_small_area,
           count(*) FILTER (status = 'no_data') AS n_no_data,
           count(*) FILTER (status = 'bad_location') AS n_bad_location,
           count(*) FILTER (status = 'denied') AS n_denied, count(*) FILTER (status = 'kept') AS n_kept,
           count(DISTINCT station_id) FILTER (status = 'kept') AS n_kept_stations
    FROM classified GROUP BY ROLLUP (basin_code)
) counts LEFT JOIN basins USING (basin_code)
"""

OUT_OF_BOUNDS_STATIONS = f"""
WITH {ENTRIES_CTES}
SELECT basin_code, row_pos, station_id, name, x, y, lon, lat FROM entries WHERE area > 100 AND {OUT_OF_BOUNDS_PREDICATE}
"""

NORMALIZE_STATION_NAMES = f"""
SELECT basin_code, row_pos, station_id, {label(PLACE_NAME_EXPR)} AS name, {label("river")} AS river FROM gauge_stations
"""

KEY_MULTIPLICITIES = """
SELECT occurrences, count(*) AS n_stations, min(station_id) AS example_id
FROM (SELECT station_id, count(*) AS occurrences FROM gauge_stations GROUP BY ALL) GROUP BY ALL
"""

LOCATE_STATIONS = """
SELECT station_id, count(basin_code) AS n_entries, list_sort(list_distinct(list(basin_code))) AS basin_codes
FROM (SELECT DISTINCT station_id FROM denied_stations) LEFT JOIN gauge_stations USING (station_id)
GROUP BY ALL
"""

_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in (
        "name",
        "lon",
        "lat",
        "x",
        "y",
        "river",
        "altitude",
        "area",
        "country",
        "dispo",
    )
)

CONFLICTING_ENTRIES = f"""
WITH {ENTRIES_CTES}
SELECT station_id, count(*) AS n_entries,
       list_filter([{_CONFLICTING_FIELD_EXPRS}], lambda field: field IS NOT NULL) AS conflicting_fields
FROM entries GROUP BY station_id HAVING len(conflicting_fields) > 0
"""

_BASIN_CONTENTS_CTE = """
contents AS (SELECT basin_code, list_sort(list(DISTINCT station_id)) AS ids FROM gauge_stations GROUP BY ALL)"""

IDENTICAL_BASIN_FILES = f"""
WITH {_BASIN_CONTENTS_CTE}
SELECT basin_code, min(basin_code) OVER copies AS group_code, count(*) OVER copies AS n_basins,
       len(ids) AS n_stations
FROM contents WINDOW copies AS (PARTITION BY ids) QUALIFY n_basins > 1
"""

OVERLAPPING_BASIN_FILES = f"""
WITH {_BASIN_CONTENTS_CTE}
SELECT a.basin_code AS basin_a, b.basin_code AS basin_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
       len(list_intersect(a.ids, b.ids)) AS n_shared,
       CASE WHEN a.ids = b.ids THEN 'identical' WHEN n_shared = n_a THEN 'a_in_b'
            WHEN n_shared = n_b THEN 'b_in_a' ELSE 'partial' END AS overlap_kind
FROM contents a JOIN contents b ON a.basin_code < b.basin_code WHERE n_shared > 0
"""

RECONCILE_CATALOG_AND_SERIES = f"""
WITH {READINGS_CTES}
SELECT station_id, count(row_pos) AS n_entries, count(obs_date) AS n_dates, count(discharge) AS n_valid,
       CASE WHEN n_entries = 0 THEN 'not_catalogued' WHEN n_dates = 0 THEN 'no_series'
            WHEN n_valid = 0 THEN 'empty_series' ELSE 'has_data' END AS status
FROM (FROM gauge_stations UNION ALL BY NAME FROM readings) GROUP BY station_id
"""

_COMPARED_FIELDS_STRUCT = """struct_pack(
    name := nullif(name, ''), x, y, river := nullif(river, ''), altitude, area, dispo := nullif(dispo, ''))"""
_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN stored.{name} IS DISTINCT FROM crawled.{name} THEN '{name}' END"
    for name in ("name", "x", "y", "river", "altitude", "area", "dispo")
)

REFRESH_CATALOG = f"""
WITH {ENTRIES_CTES}, {PAGES_CTES},
sides AS (
    SELECT *, list_filter([{_CHANGED_FIELD_EXPRS}], lambda field: field IS NOT NULL) AS differing,
           coalesce(crawled, stored) AS latest
    FROM (SELECT basin_code, station_id, arg_min({_COMPARED_FIELDS_STRUCT}, row_pos) AS stored FROM entries GROUP BY ALL)
    FULL JOIN (SELECT basin_code, station_id, {_COMPARED_FIELDS_STRUCT} AS crawled FROM crawled_entries)
    USING (basin_code, station_id)
)
SELECT basin_code, station_id,
       CASE WHEN stored IS NULL THEN 'insert'
            WHEN crawled IS NULL AND basin_code IN (SELECT basin_code FROM crawled_entries) THEN 'delete'
            WHEN crawled IS NULL THEN 'untouched'
            WHEN len(differing) > 0 THEN 'update' ELSE 'same' END AS change_kind,
       if(stored IS NULL OR crawled IS NULL, [], differing) AS changed_fields,
       latest.name, latest.x, latest.y, latest.area
FROM sides
"""
