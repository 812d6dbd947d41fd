WITH series AS (
    SELECT station_id, city_name, count(*) AS n_rows FROM daily_weather GROUP BY 1, 2
), joined AS (
    SELECT station_id, city_name, count(*) AS n FROM ${joined_readings} GROUP BY 1, 2
)
SELECT s.*, coalesce(n, 0) AS n_joined,
    CASE WHEN NOT EXISTS (FROM cities c WHERE c.station_id = s.station_id) THEN 'unknown_station'
        WHEN NOT EXISTS (FROM cities c
            WHERE c.station_id = s.station_id AND c.city_name = s.city_name)
            THEN 'unknown_name'
        WHEN n IS NULL THEN 'no_country'
        WHEN n > n_rows THEN 'multiplied'
        ELSE 'ok' END AS status
FROM series s LEFT JOIN joined USING (station_id, city_name)
