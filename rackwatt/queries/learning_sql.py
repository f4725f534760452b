"""DuckDB reference SQL for the closed-form model fits."""

from rackwatt.queries.reports_sql import SERVER_POWER_MINUTES

FIT_POWER_CURVES = f"""
WITH points AS MATERIALIZED (
    SELECT facility_id, server_id, busy_cores / cores AS x, server_watts - coalesce(gpu_watts, 0) AS y
    FROM ({SERVER_POWER_MINUTES}) WHERE server_watts IS NOT NULL AND busy_cores IS NOT NULL),
lines AS (
    SELECT facility_id, server_id, regr_intercept(y, x) AS idle_watts, regr_slope(y, x) AS load_watts
    FROM points GROUP BY facility_id, server_id HAVING count(*) >= 3 AND max(x) - min(x) >= 0.001)
SELECT facility_id, server_id, count(*) AS minute_count, idle_watts, load_watts,
    sqrt(avg(pow(y - idle_watts - load_watts * x, 2))) AS rmse
FROM points LEFT JOIN lines USING (facility_id, server_id) GROUP BY ALL"""
