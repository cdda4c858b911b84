"""DuckDB SQL reference implementations of the archive queries."""

from gaugeflow.plans.shared_sql import (
    ENTRIES_CTES,
    FILES_CTES,
    PAGES_CTES,
    READINGS_CTES,
)

LOAD_CATALOG_FILES = f"WITH {FILES_CTES} SELECT * FROM file_entries"

LOAD_SERIES_FILES = (
    f"WITH {FILES_CTES} SELECT station_id, obs_date, discharge FROM file_readings"
)

AUDIT_CATALOG_FILES = f"""
WITH {FILES_CTES}
SELECT station_id, count(*) AS occurrences, row_number() OVER (ORDER BY station_id) - 1 AS sorted_pos,
       list_sort(list(DISTINCT basin_code)) AS basin_codes
FROM file_entries GROUP BY station_id QUALIFY occurrences > 1
"""

DAMAGED_FILES = f"""
WITH {FILES_CTES},
files AS (SELECT file_path, file_text FROM catalog_files UNION ALL SELECT file_path, file_text FROM series_files),
verdicts AS (SELECT file_path, is_accepted FROM file_records UNION ALL SELECT file_path, is_accepted FROM file_lines),
counts AS (
    SELECT file_path, file_text,
           count(*) FILTER (is_accepted) AS n_accepted, count(*) FILTER (NOT is_accepted) AS n_rejected
    FROM files LEFT JOIN verdicts USING (file_path) GROUP BY ALL
)
SELECT file_path,
       CASE WHEN file_text = '' THEN 'empty' WHEN NOT ends_with(file_text, chr(10)) THEN 'cut'
            WHEN n_rejected > 0 THEN 'bad_records' WHEN n_accepted = 0 THEN 'header_only' END AS damage,
       n_accepted, n_rejected
FROM counts WHERE damage IS NOT NULL
"""

PENDING_WORK = f"""
WITH {PAGES_CTES}, {FILES_CTES}
SELECT 'basin' AS work_kind, basin_code AS work_key, basin_code IN (SELECT page_key FROM listings) AS page_ready
FROM basins ANTI JOIN catalog_files USING (basin_code)
UNION
SELECT 'station', station_id, station_id IN (SELECT page_key FROM grids)
FROM file_entries ANTI JOIN series_files USING (station_id)
"""

RESUME_CATALOG = f"""
WITH {PAGES_CTES}, {FILES_CTES}
SELECT basin_code, row_pos, station_id, origin, name, lon, lat, x, y, river, altitude, area, country, dispo
FROM (
    SELECT *, 'kept' AS origin FROM file_entries
    UNION ALL BY NAME
    SELECT *, 'built' AS origin FROM crawled_entries ANTI JOIN catalog_files USING (basin_code)
)
"""

RESUME_DISCHARGE = f"""
WITH {PAGES_CTES}, {FILES_CTES},
after_restart AS (
    SELECT station_id, obs_date, discharge FROM file_readings
    UNION ALL FROM crawled_readings ANTI JOIN series_files USING (station_id)
)
SELECT station_id,
       CASE WHEN station_id IN (SELECT station_id FROM series_files) THEN 'skipped'
            WHEN station_id IN (SELECT page_key FROM grids) THEN 'built' ELSE 'pending' END AS outcome,
       count(obs_date)::INT AS n_dates, count(discharge)::INT AS n_values,
       max(obs_date) FILTER (discharge IS NOT NULL) AS last_valid, sum(discharge) AS discharge_sum
FROM (SELECT DISTINCT station_id FROM file_entries) LEFT JOIN after_restart USING (station_id)
GROUP BY station_id
"""

EXPORT_ARCHIVE = f"""
WITH {ENTRIES_CTES}, {READINGS_CTES}
SELECT 'META/BASSIN_' || basin_code || '.csv' AS file_path, count(*) AS n_records,
       arg_min(station_id, row_pos) AS first_key, arg_max(station_id, row_pos) AS last_key,
       count(area) AS n_numbers, sum(area) AS number_sum
FROM entries GROUP BY basin_code
UNION ALL
SELECT 'OUTPUT/' || station_id || '.csv', count(obs_date),
       strftime(min(obs_date), '%d/%m/%Y'), strftime(max(obs_date), '%d/%m/%Y'), count(discharge), sum(discharge)
FROM stations LEFT JOIN readings USING (station_id) GROUP BY station_id
"""

EXTRACT_WANTED_SERIES = f"""
WITH {FILES_CTES},
wanted AS (
    FROM file_entries WHERE area > 100
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY basin_code, row_pos) = 1
),
delivered AS (
    SELECT station_id, list(obs_date ORDER BY obs_date) AS dates, list(discharge ORDER BY obs_date) AS numbers
    FROM file_readings WHERE discharge IS NOT NULL GROUP BY ALL
)
SELECT station_id, basin_code, area,
       CASE WHEN file_path IS NULL THEN 'no_file' WHEN dates IS NULL THEN 'no_data' ELSE 'delivered' END AS outcome,
       coalesce(dates, []) AS obs_dates, coalesce(numbers, []) AS discharges
FROM wanted LEFT JOIN series_files USING (station_id) LEFT JOIN delivered USING (station_id)
"""
