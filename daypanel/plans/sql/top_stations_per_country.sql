WITH counted AS (
    SELECT iso3, station_id, city_name, count(*) AS n_rows
    FROM (SELECT DISTINCT iso3, station_id, city_name FROM cities SEMI JOIN countries USING (iso3))
    JOIN daily_weather USING (station_id, city_name)
    GROUP BY 1, 2, 3
)
SELECT iso3,
    row_number() OVER (
        PARTITION BY iso3 ORDER BY n_rows DESC, station_id, city_name
    )::INT AS country_rank,
    station_id, city_name, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY iso3) AS share
FROM counted
QUALIFY country_rank <= 10
