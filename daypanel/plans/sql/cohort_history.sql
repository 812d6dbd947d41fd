-- The cohort's readings with their features, before incomplete rows are dropped.
SELECT station_id, city_name, date, season, latitude, longitude, region, continent,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    lag(min_temp_c) OVER w AS prev_day_min_temp,
    lag(avg_temp_c) OVER w AS prev_day_avg_temp,
    lag(max_temp_c) OVER w AS prev_day_max_temp,
    avg(min_temp_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp,
    avg(min_temp_c) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp,
    lag(min_temp_c) OVER w - lag(min_temp_c, 2) OVER w AS temp_trend,
    min_temp_c
FROM ${capital_readings}
WHERE record_rank <= 10
WINDOW w AS (
    PARTITION BY station_id, city_name
    ORDER BY date NULLS FIRST, min_temp_c, avg_temp_c NULLS FIRST, max_temp_c NULLS FIRST,
        season NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
        region NULLS FIRST, continent NULLS FIRST
)
