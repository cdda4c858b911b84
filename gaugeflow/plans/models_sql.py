"""DuckDB SQL for the ungauged flow regression, the only model whose definition fully determines its result."""

from gaugeflow.plans.shared_sql import ENTRIES_CTES, READINGS_CTES

ESTIMATE_UNGAUGED_FLOW = f"""
WITH {ENTRIES_CTES}, {READINGS_CTES},
catchments AS (
    SELECT station_id, ln(area) AS u, altitude AS v, median(discharge) AS observed_median,
           count(discharge) >= 60 AND observed_median > 0 AS in_training
    FROM stations LEFT JOIN monthly USING (station_id)
    WHERE area > 0 AND altitude IS NOT NULL GROUP BY station_id, area, altitude
),
fit AS (
    SELECT nullif(var_pop(u) * var_pop(v) - covar_pop(u, v) ** 2, 0) AS determinant,
           (covar_pop(u, z) * var_pop(v) - covar_pop(v, z) * covar_pop(u, v)) / determinant AS b,
           (covar_pop(v, z) * var_pop(u) - covar_pop(u, z) * covar_pop(u, v)) / determinant AS c,
           avg(z) - b * avg(u) - c * avg(v) AS a
    FROM (SELECT u, v, ln(observed_median) AS z FROM catchments WHERE in_training)
)
SELECT station_id, in_training, observed_median, exp(a + b * u + c * v) AS estimated_median FROM catchments, fit
"""
