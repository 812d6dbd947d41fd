WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, city_name ORDER BY date)
        - row_number() OVER (PARTITION BY station_id, city_name, min_temp_c ORDER BY date) AS run
    FROM ${daily_minima}
)
SELECT station_id, city_name, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days,
    min_temp_c
FROM runs
GROUP BY station_id, city_name, min_temp_c, run
HAVING n_days >= 7
