WITH places AS (
    SELECT station_id, city_name, latitude, longitude, region, continent
    FROM cities JOIN countries USING (iso3)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        AND region IS NOT NULL AND continent IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, city_name ORDER BY latitude, longitude, region, continent
    ) = 1
), history AS (
    SELECT station_id, city_name, date, season, latitude, longitude, region, continent,
        year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
        lag(min_temp_c) OVER w AS prev_day_min_temp,
        lag(avg_temp_c) OVER w AS prev_day_avg_temp,
        lag(max_temp_c) OVER w AS prev_day_max_temp,
        avg(min_temp_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp,
        avg(min_temp_c) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp,
        lag(min_temp_c) OVER w - lag(min_temp_c, 2) OVER w AS temp_trend,
        min_temp_c
    FROM ${station_days} d JOIN places USING (station_id, city_name)
    WINDOW w AS (PARTITION BY station_id, city_name ORDER BY date)
)
SELECT * FROM history WHERE COLUMNS(*) IS NOT NULL
