"""DuckDB SQL for the duplicate detection queries."""

from gaugeflow.plans.shared_sql import ENTRIES_CTES, READINGS_CTES

_PAIRS_CTE = f"""{ENTRIES_CTES}, {READINGS_CTES},
counted AS (SELECT station_id, x, y, coalesce(n_values, 0) AS n FROM stations LEFT JOIN lengths USING (station_id)),
close_pairs AS (
    SELECT a.station_id AS station_a, b.station_id AS station_b,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_m, a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b ON a.station_id < b.station_id WHERE distance_m <= 500
),
pairs AS (
    SELECT close_pairs.*, count(b.discharge)::INT AS n_shared,
           CASE WHEN count(DISTINCT b.discharge) > 1
                 AND count(DISTINCT a.discharge) FILTER (b.discharge IS NOT NULL) > 1
                THEN corr(a.discharge, b.discharge) END AS correlation
    FROM close_pairs
    LEFT JOIN monthly a ON a.station_id = station_a
    LEFT JOIN monthly b ON b.station_id = station_b AND b.obs_date = a.obs_date
    GROUP BY ALL
),
links AS (
    SELECT unnest([station_a, station_b]) AS station_id, unnest([station_b, station_a]) AS other_id,
           unnest([n_a, n_b]) AS n_values, unnest([n_b, n_a]) AS other_n_values
    FROM pairs WHERE n_shared >= 12 AND correlation >= 0.98
)"""

_GROUPS_CTE = f"""RECURSIVE {_PAIRS_CTE},
reachable(station_id, other_id) AS (
    SELECT station_id, station_id FROM links
    UNION SELECT r.station_id, l.other_id FROM reachable r JOIN links l ON l.station_id = r.other_id
),
members AS (
    SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_values,
           row_number() OVER (PARTITION BY group_id ORDER BY n_values DESC, station_id) AS place
    FROM (SELECT station_id, min(other_id) AS group_id FROM reachable GROUP BY ALL) JOIN lengths USING (station_id)
)"""

NEAR_DUPLICATE_STATIONS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"

KEEP_LONGEST_RECORD = f"""
WITH {_PAIRS_CTE}
SELECT station_id, other_id AS kept_id, n_values, other_n_values AS kept_n_values,
       station_id IN (SELECT station_id FROM denied_stations) AS already_denied
FROM links WHERE other_n_values > n_values OR (other_n_values = n_values AND other_id < station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY other_n_values DESC, other_id) = 1
"""

DUPLICATE_STATION_GROUPS = f"""
WITH {_GROUPS_CTE} SELECT station_id, group_id, group_size, n_values, place = 1 AS is_kept FROM members
"""

SPLICE_DUPLICATE_SERIES = f"""
WITH {_GROUPS_CTE}
SELECT target.station_id, obs_date, discharge, donor.station_id AS source_id
FROM members target JOIN members donor USING (group_id) JOIN monthly ON monthly.station_id = donor.station_id
WHERE target.place = 1 QUALIFY donor.place = min(donor.place) OVER (PARTITION BY group_id, obs_date)
"""

IDENTICAL_SERIES = f"""
WITH {READINGS_CTES}
SELECT station_id, min(station_id) OVER copies AS group_id, count(*) OVER copies AS n_stations,
       len(series)::INT AS n_values
FROM (SELECT station_id, list((obs_date, discharge) ORDER BY obs_date) AS series FROM monthly GROUP BY ALL)
WHERE len(series) >= 12 WINDOW copies AS (PARTITION BY series) QUALIFY n_stations > 1
"""

ALL_SIMILAR_SERIES = f"""
WITH {READINGS_CTES},
counted AS (FROM monthly JOIN lengths USING (station_id) WHERE n_values >= 12)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*)::INT AS n_equal,
       n_equal / (a.n_values + b.n_values - n_equal) AS similarity
FROM counted a JOIN counted b USING (obs_date, discharge) WHERE a.station_id < b.station_id
GROUP BY a.station_id, b.station_id, a.n_values, b.n_values HAVING similarity >= 0.7
"""
