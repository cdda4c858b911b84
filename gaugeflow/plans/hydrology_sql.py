"""DuckDB SQL for the hydrological statistics queries."""

from gaugeflow.plans.shared_sql import (
    ENTRIES_CTES,
    READINGS_CTES,
    SCREENING_CTES,
    located,
)

_SECONDS_IN_MONTH = "day(last_day(obs_date)) * 86400"

ANNUAL_DISCHARGE = f"""
WITH {READINGS_CTES}
SELECT station_id, year(obs_date)::INT AS obs_year, count(*)::INT AS n_months, avg(discharge) AS mean_discharge,
       min(discharge) AS min_discharge, max(discharge) AS max_discharge,
       first(month(obs_date) ORDER BY discharge DESC, obs_date)::INT AS peak_month,
       CASE WHEN count(*) = 12 THEN sum(discharge * {_SECONDS_IN_MONTH}) END AS volume_m3
FROM monthly GROUP BY station_id, obs_year
"""

SEASONAL_REGIME = f"""
WITH {READINGS_CTES}
SELECT *, CASE WHEN count(*) OVER station = 12 AND avg(mean_discharge) OVER station > 0
               THEN mean_discharge / avg(mean_discharge) OVER station END AS coefficient
FROM (
    SELECT station_id, month(obs_date)::INT AS month_of_year, count(*)::INT AS n_years,
           avg(discharge) AS mean_discharge, stddev_samp(discharge) AS sd_discharge
    FROM monthly GROUP BY ALL
) WINDOW station AS (PARTITION BY station_id)
"""

FLOW_DURATION_CURVES = f"""
WITH {READINGS_CTES}
SELECT station_id, exceed_pct, n_values, discharge
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY discharge DESC) AS place FROM monthly)
JOIN lengths USING (station_id), unnest([5, 10, 25, 50, 75, 90, 95]) AS shares(exceed_pct)
WHERE n_values >= 12 AND place = (exceed_pct * n_values + 99) // 100
"""

MONTHLY_ANOMALIES = f"""
WITH {READINGS_CTES}
SELECT station_id, obs_date, discharge, avg(discharge) OVER season AS normal,
       CASE WHEN normal > 1e-9 THEN 100 * discharge / normal END AS pct_of_normal,
       (rank() OVER (season ORDER BY discharge))::INT AS dry_rank,
       CASE WHEN count(*) OVER past_year = 12 THEN avg(discharge) OVER past_year END AS mean_12
FROM monthly
WINDOW season AS (PARTITION BY station_id, month(obs_date)),
       past_year AS (PARTITION BY station_id ORDER BY time_index RANGE 11 PRECEDING)
"""

LOW_FLOW_SPELLS = f"""
WITH {READINGS_CTES},
thresholds AS (
    SELECT station_id, list_sort(list(discharge))[(count(*) + 4) // 5] AS threshold
    FROM monthly GROUP BY ALL HAVING count(*) >= 60
)
SELECT station_id, min(obs_date) AS spell_start, max(obs_date) AS spell_end, count(*)::INT AS n_months, threshold,
       min(discharge) AS min_discharge, sum((threshold - discharge) * {_SECONDS_IN_MONTH}) AS deficit_m3
FROM (
    SELECT *, time_index - row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS run
    FROM monthly JOIN thresholds USING (station_id) WHERE discharge <= threshold
) GROUP BY station_id, threshold, run
"""

DISCHARGE_TRENDS = f"""
WITH {READINGS_CTES}
SELECT station_id, (count(DISTINCT earlier) + 1)::INT AS n_years, min(earlier) AS first_year,
       max(later) AS last_year, sum(sign(change))::INT AS kendall_s, median(change / (later - earlier)) AS sen_slope
FROM year_pairs GROUP BY ALL
"""

REGIONAL_RUNOFF = f"""
WITH {SCREENING_CTES}, {located("kept_stations")}
SELECT wmo_reg, wmo_subreg, year(obs_date)::INT AS obs_year, count(DISTINCT station_id) AS n_stations,
       count(*) AS n_values, 1000 * sum(discharge) / sum(area) AS specific_discharge
FROM located JOIN monthly USING (station_id) WHERE poly_id IS NOT NULL GROUP BY ALL
"""

GRIDDED_RUNOFF = f"""
WITH {SCREENING_CTES}
SELECT floor(2 * lon)::INT AS cell_x, floor(2 * lat)::INT AS cell_y, obs_date, count(*) AS n_stations,
       median(1000 * discharge / area) AS median_specific
FROM kept_stations JOIN monthly USING (station_id) WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
"""

BASIN_SPECIFIC_DISCHARGES = f"""
WITH {ENTRIES_CTES}, {READINGS_CTES}
SELECT basin_code, list(1000 * discharge / area) AS numbers
FROM stations JOIN monthly USING (station_id) WHERE area > 100 GROUP BY ALL
"""

# The deficit is the cumulative shortfall over consecutive months minus its running minimum (capped at zero).
RESERVOIR_STORAGE_YIELD = f"""
WITH {READINGS_CTES},
flows AS (
    SELECT *, (count(*) OVER station)::INT AS n_values, avg(discharge) OVER station AS mean,
           time_index - row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS stretch
    FROM monthly WHERE discharge >= 0 WINDOW station AS (PARTITION BY station_id) QUALIFY n_values >= 120
),
balances AS (
    SELECT *, mean * draft_pct / 100 AS draft, sum((draft - discharge) * day(last_day(obs_date)) * 86400) OVER (
        PARTITION BY station_id, draft_pct, stretch ORDER BY obs_date) AS balance
    FROM flows, (VALUES (30), (50), (70), (90)) drafts(draft_pct)
),
deficits AS (
    SELECT *, balance - least(0, min(balance) OVER (
        PARTITION BY station_id, draft_pct, stretch ORDER BY obs_date)) AS deficit
    FROM balances
),
runs AS (
    SELECT *, max(deficit) OVER (PARTITION BY station_id, draft_pct) AS storage_m3,
           time_index - row_number() OVER (PARTITION BY station_id, draft_pct, deficit > 0 ORDER BY obs_date) AS run
    FROM deficits
),
periods AS (SELECT *, min(obs_date) OVER (PARTITION BY station_id, draft_pct, deficit > 0, run) AS began FROM runs)
SELECT station_id, draft_pct, n_values, draft, storage_m3,
       min(began) FILTER (deficit > 0) AS critical_start, min(obs_date) FILTER (deficit > 0) AS critical_end
FROM periods WHERE deficit >= storage_m3 * (1 - 1e-9) GROUP BY ALL
"""
