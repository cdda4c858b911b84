"""DuckDB SQL equivalents of the individual job steps."""

from gaugeflow.plans.shared_sql import (
    ENTRIES_CTES,
    FILES_CTES,
    PAGES_CTES,
    READINGS_CTES,
)

FILTER_AVAILABLE = f"""
WITH {PAGES_CTES},
latest AS (FROM listings QUALIFY page_id = max(page_id) OVER (PARTITION BY page_key))
SELECT page_key AS basin_code, (tr_no - 1)::INT AS place, tr.code AS station_id, tr.cells[5] AS dispo
FROM (SELECT page_key, unnest(shown) AS tr, generate_subscripts(shown, 1) AS tr_no FROM latest)
WHERE tr.cells[5] != 'non disponible'
"""

FILTER_MIN_AREA = f"WITH {ENTRIES_CTES} SELECT basin_code, row_pos, station_id, area FROM entries WHERE area > 100"

STATIONS_WITH_DATA = f"""
WITH {READINGS_CTES}
SELECT station_id, basin_code, row_pos FROM gauge_stations
WHERE station_id IN (SELECT station_id FROM readings WHERE discharge IS NOT NULL)
"""

EXCLUDE_STATIONS = """
SELECT station_id, basin_code, row_pos FROM gauge_stations ANTI JOIN denied_stations USING (station_id)
"""

JOIN_BASIN_NAME = f"""
WITH {PAGES_CTES}
SELECT basin_code, row_pos, station_id, basin_name FROM gauge_stations LEFT JOIN basins USING (basin_code)
"""

DUPLICATE_KEYS = """
SELECT station_id, count(*) AS occurrences, row_number() OVER (ORDER BY station_id) - 1 AS sorted_pos,
       list_sort(list(DISTINCT basin_code)) AS basin_codes
FROM gauge_stations GROUP BY station_id QUALIFY occurrences > 1
"""

UNION_CATALOGS = f"""
WITH {ENTRIES_CTES}, {FILES_CTES}, {PAGES_CTES}
SELECT 'files' AS source, * FROM file_entries
UNION ALL BY NAME SELECT 'table' AS source, * FROM entries
UNION ALL BY NAME SELECT 'pages' AS source, * FROM listed_entries SEMI JOIN basins USING (basin_code)
"""

UNPIVOT_MONTHS = f"WITH {PAGES_CTES} SELECT * FROM grid_months SEMI JOIN latest_grids USING (page_id)"
