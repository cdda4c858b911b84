"""DuckDB SQL for the portal page queries."""

from gaugeflow.plans.shared_sql import PAGES_CTES

EXTRACT_BASINS = f"WITH {PAGES_CTES} SELECT * FROM basins"

EXTRACT_STATION_LIST = f"WITH {PAGES_CTES} SELECT * FROM listed"

EXTRACT_STATION_SHEETS = f"WITH {PAGES_CTES} SELECT * FROM sheets"

REPROJECT_STATIONS = f"WITH {PAGES_CTES} SELECT station_id, x, y, lon, lat FROM sheets LEFT JOIN degrees USING (x, y)"

EXTRACT_DISCHARGE_GRIDS = (
    f"WITH {PAGES_CTES} SELECT * FROM grid_years SEMI JOIN latest_grids USING (page_id)"
)

STATION_SHEET_HISTORY = f"""
WITH {PAGES_CTES},
changes AS (
    SELECT *, lag((x, y, river, altitude, area)) OVER (PARTITION BY page_key ORDER BY page_id)
              IS DISTINCT FROM (x, y, river, altitude, area) AS is_new
    FROM sheet_pages
),
versions AS (
    SELECT page_key AS station_id, version_no::INT AS version_no, arg_min(fetched_at, page_id) AS valid_from,
           count(*) AS n_fetches, x, y, river, altitude, area
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY page_key ORDER BY page_id) AS version_no FROM changes)
    GROUP BY ALL
)
SELECT station_id, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
       n_fetches, x, y, river, altitude, area
FROM versions
"""

CRAWL_PROGRESS = f"""
WITH {PAGES_CTES},
progress AS (
    SELECT basin_code, station_id, station_id IN (SELECT station_id FROM sheets) AS has_sheet,
           station_id IN (SELECT page_key FROM grids) AS has_grid
    FROM listed
)
SELECT basin_code, basin_name, basin_code IN (SELECT page_key FROM listings) AS has_listing,
       count(station_id) AS n_listed, count(*) FILTER (has_sheet) AS n_with_sheet,
       count(*) FILTER (has_grid) AS n_with_grid, count(*) FILTER (has_sheet AND has_grid) AS n_complete
FROM basins LEFT JOIN progress USING (basin_code) GROUP BY basin_code, basin_name
"""

REJECT_PAGES = f"""
WITH {PAGES_CTES}
SELECT page_id, kind, page_key,
       CASE WHEN coalesce(html, '') = '' THEN 'empty'
            WHEN NOT contains(html, '</html>') THEN 'cut'
            WHEN kind NOT IN ('search', 'listing', 'sheet', 'grid') THEN 'bad_key'
            WHEN page_key IS NULL AND kind != 'search' THEN 'bad_key'
            ELSE 'layout' END AS reason,
       bool_or(is_readable) OVER (PARTITION BY kind, page_key) AS has_readable
FROM judged_pages QUALIFY NOT is_readable
"""

BUILD_CATALOG = f"""
WITH {PAGES_CTES}
SELECT basin_code, row_pos, station_id, nullif(basin_name, '') AS basin_name,
       name, lon, lat, x, y, river, altitude, area, country, dispo
FROM crawled_entries JOIN basins USING (basin_code)
"""

BUILD_DISCHARGE = f"WITH {PAGES_CTES} SELECT * FROM crawled_readings SEMI JOIN gauge_stations USING (station_id)"
