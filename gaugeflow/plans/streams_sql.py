"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from gaugeflow.plans.shared_sql import FILES_CTES, PAGES_CTES, READINGS_CTES

STREAM_CATALOG = f"""
WITH {PAGES_CTES}
SELECT basin_code, station_id, row_pos, name, dispo, lon, lat, x, y, river, altitude, area FROM listed_entries
"""

STREAM_DISCHARGE_PAGES = f"""
WITH {PAGES_CTES} SELECT * FROM grid_months QUALIFY page_id = max(page_id) OVER (PARTITION BY station_id, obs_date)
"""

STREAM_FETCH_HEALTH = f"""
WITH {PAGES_CTES}
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, kind, count(*) AS n_fetches,
       count(*) FILTER (NOT is_readable) AS n_unreadable, count(DISTINCT page_key) AS n_keys
FROM judged_pages GROUP BY ALL
"""

STREAM_STATION_STATUS = f"""
WITH {READINGS_CTES}
SELECT station_id, count(discharge) AS n_valid, max(obs_date) FILTER (discharge IS NOT NULL) AS last_valid,
       arg_max(discharge, obs_date) FILTER (discharge IS NOT NULL) AS last_discharge, last_fetched_at
FROM readings
JOIN (SELECT station_id, max(fetched_at) AS last_fetched_at FROM gauge_readings GROUP BY ALL) USING (station_id)
GROUP BY ALL
"""

STREAM_SERIES_FILES = f"""
WITH {FILES_CTES} SELECT station_id, obs_date, discharge, file_path AS source_file FROM file_readings
"""
