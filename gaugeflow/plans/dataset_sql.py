"""DuckDB SQL reference implementations of the dataset queries."""

from gaugeflow.plans.shared_sql import (
    ENTRIES_CTES,
    FILES_CTES,
    ON_CALENDAR_PREDICATE,
    PAGES_CTES,
    PLACE_NAME_EXPR,
    READINGS_CTES,
    SCREENING_CTES,
    classified,
    latest_readings_cte,
    label,
    located,
)


def _numbered_cte(entries_table: str, order_by: str = "basin_code, row_pos") -> str:
    return f"""{located(entries_table)},
numbered AS (
    SELECT * EXCLUDE (wmo_reg, wmo_subreg), row_number() OVER (ORDER BY {order_by}) - 1 AS station_index,
           region_code // 100 AS wmo_reg, region_code % 100 AS wmo_subreg,
           row_number() OVER (PARTITION BY region_code ORDER BY {order_by}) AS k,
           CASE WHEN k <= 9999 THEN region_code::BIGINT * 10000 + 9999 - k END AS number
    FROM (SELECT *, wmo_reg * 100 + wmo_subreg AS region_code FROM located)
)"""


def _build_stations_query(ctes: str, entries_table: str, readings_table: str) -> str:
    return f"""
WITH {ctes}, {classified("classified", entries_table, readings_table)},
kept AS (FROM classified WHERE status = 'kept'), {_numbered_cte("kept")},
totals AS (
    SELECT station_id, count(discharge)::INT AS n, sum(discharge) AS discharge_sum
    FROM {readings_table} WHERE {ON_CALENDAR_PREDICATE} GROUP BY ALL
)
SELECT station_index, station_id, number, wmo_reg, wmo_subreg, {label(PLACE_NAME_EXPR)} AS name, {label("river")} AS river,
       left(country, 60) AS country, strftime(last_valid, '%d-%m-%Y') AS last_update, '19-01-2021' AS file_date,
       altitude, area, lat, lon, coalesce(n, 0) AS n_months, discharge_sum
FROM numbered LEFT JOIN totals USING (station_id)
"""


BUILD_DATASET = _build_stations_query(
    f"{ENTRIES_CTES}, {READINGS_CTES}", "entries", "readings"
)

BUILD_DATASET_FROM_FILES = _build_stations_query(
    FILES_CTES, "file_entries", "file_readings"
)

BUILD_DATASET_FROM_PAGES = _build_stations_query(
    PAGES_CTES, "crawled_entries", "crawled_readings"
)

CONFORM_TO_TEMPLATE = f"""
WITH counts AS (
    SELECT MAP {{
        'time': 2568, 'hydrographs': sum(n_months), 'mergedhydro': sum(n_months), 'number': count(number),
        'name': count(name), 'river': count(river), 'country': count(country), 'altitude': count(altitude),
        'area': count(area), 'lat': count(lat), 'lon': count(lon), 'WMOreg': count(wmo_reg),
        'WMOsubreg': count(wmo_subreg), 'LastUpdate': count(last_update), 'FileDate': count(file_date)
    }} AS filled
    FROM ({BUILD_DATASET})
)
SELECT var_name, var_pos, dtype, dims,
       list_sort(list_transform(
           list_filter(attrs, lambda a: a.attr_name != '_FillValue' AND a.attr_value IS NOT NULL),
           lambda a: a.attr_name || '=' || if(
               var_name = 'time' AND a.attr_name = 'units', 'seconds since 1807-01-15 00:00:00', a.attr_value)
       )) AS attrs,
       CASE WHEN var_name IN ('time', 'hydrographs', 'mergedhydro') THEN 1e20
            WHEN var_name = 'area' THEN -999 END AS fill_value,
       coalesce(filled[var_name], 0)::BIGINT AS n_filled
FROM template_variables, counts
WHERE var_name NOT IN ('calculatedhydro', 'flags', 'alt_hydrograph', 'alternative_index')
"""

NUMBER_STATIONS = f"""
WITH {SCREENING_CTES}, {_numbered_cte("kept")}
SELECT basin_code, row_pos, station_id, station_index, region_code, wmo_reg, wmo_subreg, number FROM numbered
"""

EXTEND_DATASET = f"""
WITH {SCREENING_CTES},
early_log AS (FROM gauge_readings WHERE fetched_at < TIMESTAMPTZ '2021-03-22 00:00:00+00'),
{latest_readings_cte("early_readings", "early_log")}, {classified("early", "entries", "early_readings")},
released AS (
    SELECT basin_code, row_pos, station_id, lon, lat, min(release_no) AS first_release
    FROM (SELECT *, 1 AS release_no FROM early UNION ALL SELECT *, 2 FROM classified)
    WHERE status = 'kept' GROUP BY ALL
),
{_numbered_cte("released", "first_release, basin_code, row_pos")}
SELECT basin_code, row_pos, station_id, first_release, station_index, number, coalesce(n_values, 0) AS n_months
FROM numbered LEFT JOIN lengths USING (station_id)
"""

EXPORT_WITH_SENTINELS = f"""
WITH {ENTRIES_CTES}, {READINGS_CTES}
SELECT basin_code, row_pos, station_id,
       coalesce(nullif(name, ''), 'XXX') AS name, coalesce(nullif(river, ''), 'XXX') AS river,
       coalesce(altitude, -999) AS altitude, if(area >= 0, area, -999) AS area,
       coalesce(lat, -999) AS lat, coalesce(lon, -999) AS lon,
       2568 - coalesce(n, 0) AS n_fill, coalesce(total, 0) AS discharge_sum
FROM entries LEFT JOIN (
    SELECT station_id, count(*)::INT AS n, sum(discharge) AS total FROM monthly WHERE discharge != 1e20 GROUP BY 1
) USING (station_id)
"""

_ALIGNED_CTE = f"""{SCREENING_CTES},
aligned AS (
    SELECT station_id, time_index, obs_date, discharge
    FROM (SELECT station_id, calendar.* FROM kept_stations, calendar) LEFT JOIN readings USING (station_id, obs_date)
)"""

ALIGN_MONTHLY_SERIES = f"WITH {_ALIGNED_CTE} SELECT * FROM aligned"

HYDROGRAPH_MATRIX = f"""
WITH {_ALIGNED_CTE},
vectors AS (SELECT station_id, list(discharge ORDER BY time_index) AS hydrograph FROM aligned GROUP BY ALL)
SELECT row_number() OVER (ORDER BY basin_code, row_pos) - 1 AS station_index, station_id, hydrograph
FROM kept JOIN vectors USING (station_id)
"""

TIME_AXIS_COVERAGE = f"""
WITH {_ALIGNED_CTE},
spans AS (SELECT station_id, min(obs_date) AS opened, max(obs_date) AS closed FROM monthly GROUP BY ALL)
SELECT time_index, obs_date, (obs_date - DATE '1807-01-15')::BIGINT * 86400 AS time_seconds,
       count(discharge) AS n_reporting, count(*) FILTER (obs_date BETWEEN opened AND closed) AS n_open
FROM calendar LEFT JOIN (FROM aligned JOIN spans USING (station_id)) USING (time_index, obs_date) GROUP BY ALL
"""

RELEASE_CHANGES = f"""
WITH early_log AS (FROM gauge_readings WHERE fetched_at < TIMESTAMPTZ '2021-03-22 00:00:00+00'),
{latest_readings_cte("early_readings", "early_log")}, {latest_readings_cte("all_readings")},
published AS ({EXTEND_DATASET})
SELECT station_index, datediff('month', DATE '1807-01-15', obs_date)::INT AS time_index, station_id, number,
       CASE WHEN old_discharge IS NULL THEN 'month_added' WHEN new_discharge IS NULL THEN 'month_blanked'
            ELSE 'month_revised' END AS change_kind, obs_date, old_discharge, new_discharge
FROM (
    SELECT published.*, obs_date, if(first_release = 1, e.discharge, NULL) AS old_discharge,
           a.discharge AS new_discharge
    FROM published JOIN all_readings a USING (station_id) LEFT JOIN early_readings e USING (station_id, obs_date)
) WHERE {ON_CALENDAR_PREDICATE} AND old_discharge IS DISTINCT FROM new_discharge
UNION ALL
SELECT station_index, -1, station_id, number, 'station_added', NULL, NULL, NULL FROM published WHERE first_release = 2
"""


def _build_merge_source_query(
    source_no: int, stations_query: str, ctes: str, readings_table: str
) -> str:
    return f"""
SELECT *, {source_no} AS source_no FROM ({stations_query}) LEFT JOIN (
    WITH {ctes} SELECT station_id, list(struct_pack(obs_date, discharge)) AS series
    FROM {readings_table} WHERE discharge IS NOT NULL AND {ON_CALENDAR_PREDICATE} GROUP BY ALL
) USING (station_id)"""


MERGE_DATASETS = f"""
WITH sources AS MATERIALIZED (
    {_build_merge_source_query(1, BUILD_DATASET, READINGS_CTES, "readings")}
    UNION ALL {_build_merge_source_query(2, BUILD_DATASET_FROM_PAGES, PAGES_CTES, "crawled_readings")}
    UNION ALL {_build_merge_source_query(3, BUILD_DATASET_FROM_FILES, FILES_CTES, "file_readings")}
),
merged_months AS (
    SELECT station_id, arg_min(discharge, source_no) AS discharge, count(DISTINCT discharge::FLOAT) > 1 AS conflicts
    FROM (SELECT station_id, source_no, unnest(series, recursive := true) FROM sources) GROUP BY station_id, obs_date
),
merged AS (
    SELECT station_id, count(*) AS n, count(*) FILTER (conflicts) AS n_differing, sum(discharge) AS merged_sum
    FROM merged_months GROUP BY ALL
),
own AS (
    SELECT *, max(strptime(last_update, '%d-%m-%Y')) OVER station AS updated FROM sources
    WINDOW station AS (PARTITION BY station_id) QUALIFY source_no = min(source_no) OVER station
),
counted AS (SELECT *, row_number() OVER (PARTITION BY wmo_reg, wmo_subreg ORDER BY source_no, station_index) k FROM own)
SELECT row_number() OVER (ORDER BY source_no, counted.station_index) - 1 AS station_index, station_id, source_no,
       CASE WHEN k <= 9999 THEN (wmo_reg * 100 + wmo_subreg)::BIGINT * 10000 + 9999 - k END AS number, name, area,
       strftime(updated, '%d-%m-%Y') AS last_update, n_months AS n_own, coalesce(n, 0)::INT AS n_merged,
       coalesce(n_differing, 0)::INT AS n_conflicts, merged_sum
FROM counted LEFT JOIN merged USING (station_id)
"""
