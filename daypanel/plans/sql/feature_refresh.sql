WITH minima AS (
    SELECT 'old' AS version, * EXCLUDE (n_readings) FROM ${daily_minima}
    UNION ALL SELECT 'new', * FROM ${revised_minima}
), features AS (
    SELECT version, station_id, city_name, date,
        [
            min_temp_c,
            lag(min_temp_c) OVER w,
            avg(min_temp_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
            avg(min_temp_c) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
            lag(min_temp_c) OVER w - lag(min_temp_c, 2) OVER w
        ] AS v
    FROM minima
    WINDOW w AS (PARTITION BY version, station_id, city_name ORDER BY date)
)
SELECT station_id, city_name, date,
    CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END
        AS outcome,
    n.v[1] AS min_temp_c, n.v[2] AS prev_day_min_temp, n.v[3] AS rolling_7d_min_temp,
    n.v[4] AS rolling_30d_min_temp, n.v[5] AS temp_trend
FROM (FROM features WHERE version = 'old') o
FULL JOIN (FROM features WHERE version = 'new') n USING (station_id, city_name, date)
WHERE list_bool_or([
    coalesce(abs(o.v[i] - n.v[i]) >= 1e-9, o.v[i] IS DISTINCT FROM n.v[i]) FOR i IN range(1, 6)
])
