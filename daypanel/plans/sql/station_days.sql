SELECT station_id, city_name, w.date::DATE AS date, season, min_temp_c, avg_temp_c, max_temp_c,
    count(*) OVER one_day AS n_readings, count(DISTINCT min_temp_c) OVER one_day > 1 AS conflicting
FROM daily_weather w
WHERE city_name IS NOT NULL AND w.date IS NOT NULL AND min_temp_c IS NOT NULL
WINDOW one_day AS (PARTITION BY station_id, city_name, w.date::DATE)
QUALIFY row_number() OVER (
    one_day ORDER BY min_temp_c, avg_temp_c NULLS LAST, max_temp_c NULLS LAST, season NULLS LAST
) = 1
