"""DuckDB SQL for the reading log queries."""

from gaugeflow.plans.duplicates_sql import IDENTICAL_SERIES
from gaugeflow.plans.shared_sql import (
    FILES_CTES,
    PAGES_CTES,
    READINGS_CTES,
    SCREENING_CTES,
    finite_or_null_sql,
)

STATION_RECORD_SUMMARY = f"""
WITH {READINGS_CTES}
SELECT station_id, count(*) AS n_dates, count(discharge) AS n_valid,
       min(obs_date) FILTER (discharge IS NOT NULL) AS first_valid,
       max(obs_date) FILTER (discharge IS NOT NULL) AS last_valid, strftime(last_valid, '%d-%m-%Y') AS last_update
FROM readings GROUP BY station_id
"""

READING_REVISIONS = f"""
SELECT reading_id, station_id, obs_date, lag(reading_id) OVER history AS previous_id,
       lag(discharge) OVER history AS old_discharge, discharge AS new_discharge,
       CASE WHEN old_discharge IS NULL THEN 'filled' WHEN discharge IS NULL THEN 'blanked'
            ELSE 'revised' END AS change_kind,
       fetched_at
FROM (SELECT DISTINCT * REPLACE ({finite_or_null_sql("discharge")} AS discharge) FROM gauge_readings)
WINDOW history AS (PARTITION BY station_id, obs_date ORDER BY reading_id)
QUALIFY previous_id IS NOT NULL AND old_discharge IS DISTINCT FROM discharge
"""

VALIDATE_READINGS = f"""
SELECT station_id, verdict, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (
    SELECT station_id, obs_date,
           CASE WHEN row_number() OVER (PARTITION BY reading_id) > 1 THEN 'repeat'
                WHEN reading_id < max(reading_id) OVER (PARTITION BY station_id, obs_date) THEN 'superseded'
                WHEN day(obs_date) != 15 THEN 'off_day'
                WHEN year(obs_date) NOT BETWEEN 1807 AND 2020 THEN 'off_calendar'
                WHEN {finite_or_null_sql("discharge")} IS NULL THEN 'missing'
                WHEN discharge < 0 THEN 'negative' ELSE 'good' END AS verdict
    FROM gauge_readings
) GROUP BY ALL
"""

UPSERT_READINGS = f"WITH {READINGS_CTES} SELECT * FROM readings"

MERGE_CRAWLED_SERIES = f"""
WITH {READINGS_CTES}, {PAGES_CTES},
merged AS (
    SELECT station_id, if(page.obs_date IS NULL, stored.discharge, page.discharge) AS discharge,
           CASE WHEN stored.obs_date IS NULL THEN 'inserted' WHEN page.obs_date IS NULL THEN 'untouched'
                WHEN stored.discharge IS NOT DISTINCT FROM page.discharge THEN 'same'
                WHEN page.discharge IS NULL THEN 'blanked' ELSE 'revised' END AS change
    FROM readings stored FULL JOIN crawled_readings page USING (station_id, obs_date)
)
SELECT station_id, count_if(change = 'inserted')::INT AS n_inserted,
       count_if(change = 'untouched')::INT AS n_untouched, count_if(change = 'same')::INT AS n_same,
       count_if(change = 'blanked')::INT AS n_blanked, count_if(change = 'revised')::INT AS n_revised,
       sum(discharge) AS discharge_sum
FROM merged GROUP BY ALL
"""

RECONCILE_SERIES_SOURCES = f"""
WITH {READINGS_CTES}, {FILES_CTES}, {PAGES_CTES},
dates AS (
    SELECT station_id, obs_date, list(source) AS sources, count(DISTINCT [discharge]) > 1 AS is_conflict
    FROM (
        SELECT *, 'log' AS source FROM readings
        UNION ALL BY NAME SELECT *, 'files' AS source FROM file_readings
        UNION ALL BY NAME SELECT *, 'pages' AS source FROM crawled_readings
    ) GROUP BY ALL
)
SELECT station_id, count(*) FILTER ('log' IN sources) AS n_in_log,
       count(*) FILTER ('files' IN sources) AS n_in_files, count(*) FILTER ('pages' IN sources) AS n_in_pages,
       count(*) FILTER (len(sources) > 1) AS n_compared, count(*) FILTER (is_conflict) AS n_conflicts,
       min(obs_date) FILTER (is_conflict) AS first_conflict
FROM dates GROUP BY ALL
"""

SERIES_GAPS = f"""
WITH {READINGS_CTES}
SELECT station_id, (obs_date + INTERVAL 1 MONTH)::DATE AS gap_start,
       (lead(obs_date) OVER record - INTERVAL 1 MONTH)::DATE AS gap_end,
       lead(time_index) OVER record - time_index - 1 AS n_months
FROM monthly WINDOW record AS (PARTITION BY station_id ORDER BY obs_date) QUALIFY n_months > 0
"""

STUCK_GAUGE_RUNS = f"""
WITH {READINGS_CTES}
SELECT station_id, min(obs_date) AS run_start, max(obs_date) AS run_end, count(*)::INT AS n_months, discharge
FROM (
    SELECT *, time_index - row_number() OVER (PARTITION BY station_id, discharge ORDER BY obs_date) AS run
    FROM monthly WHERE discharge != 0
) GROUP BY station_id, discharge, run HAVING n_months >= 4
"""

DISCHARGE_SPIKES = f"""
WITH {READINGS_CTES},
seasons AS (
    SELECT station_id, month(obs_date) AS season, list_sort(list(discharge))[(count(*) + 1) // 2] AS usual
    FROM monthly GROUP BY ALL HAVING count(*) >= 5
)
SELECT station_id, obs_date, discharge, usual, discharge / usual AS ratio
FROM (SELECT *, month(obs_date) AS season FROM monthly) JOIN seasons USING (station_id, season)
WHERE usual > 0 AND discharge > 8 * usual
"""

DETECT_LEVEL_SHIFTS = f"""
WITH {READINGS_CTES},
splits AS (
    SELECT station_id, obs_year AS break_year, abs(sum(sign(change)))::INT AS k_stat
    FROM yearly JOIN year_pairs USING (station_id) WHERE earlier <= obs_year AND obs_year < later
    GROUP BY station_id, obs_year
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY k_stat DESC, obs_year) = 1
)
SELECT station_id, count(*)::INT AS n_years, break_year, k_stat,
       least(1, 2 * exp(-6 * (k_stat ** 2) / (n_years ** 3 + n_years ** 2))) AS p_value,
       avg(mean) FILTER (obs_year <= break_year) AS mean_before,
       avg(mean) FILTER (obs_year > break_year) AS mean_after
FROM splits JOIN yearly USING (station_id) GROUP BY station_id, break_year, k_stat
"""

EXACT_ACTIVE_STATIONS = """
WITH reported AS (SELECT station_id, year(obs_date)::INT AS y FROM gauge_readings WHERE isfinite(discharge))
SELECT period_kind, period_start, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM (
    SELECT 'year' AS period_kind, y AS period_start, station_id FROM reported
    UNION ALL SELECT 'decade', y // 10 * 10, station_id FROM reported
    UNION ALL SELECT 'all', 0, station_id FROM reported
) GROUP BY ALL
"""

PUBLISH_QUALITY_FLAGS = f"""
WITH {SCREENING_CTES},
seasons AS (
    SELECT station_id, month(obs_date) AS season, list_sort(list(discharge))[(count(*) + 1) // 2] AS usual
    FROM monthly GROUP BY ALL HAVING count(*) >= 5
),
ratios AS (
    SELECT station_id, obs_date, discharge, if(usual > 0, discharge / usual, NULL) AS ratio,
           floor(2 * lon) AS cell_x, floor(2 * lat) AS cell_y
    FROM (SELECT *, month(obs_date) AS season FROM monthly) JOIN kept_stations USING (station_id)
    LEFT JOIN seasons USING (station_id, season)
),
regions AS (
    SELECT cell_x, cell_y, obs_date, list_sort(list(ratio))[(count(*) + 1) // 2] AS regional_ratio
    FROM ratios WHERE ratio IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
),
copied AS ({IDENTICAL_SERIES}),
stuck AS ({STUCK_GAUGE_RUNS})
SELECT station_id, obs_date, discharge, ratio, regional_ratio,
       CASE WHEN discharge < 0 THEN 'negative'
            WHEN station_id IN (SELECT station_id FROM copied) THEN 'copied'
            WHEN EXISTS (
                FROM stuck WHERE stuck.station_id = ratios.station_id AND obs_date BETWEEN run_start AND run_end
            ) THEN 'stuck'
            WHEN ratio > 8 * greatest(1, coalesce(regional_ratio, 1)) THEN 'spike' ELSE 'passed' END AS flag
FROM ratios LEFT JOIN regions USING (cell_x, cell_y, obs_date)
"""
