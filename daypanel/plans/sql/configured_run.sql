WITH history AS (
    SELECT city_name, date, season, latitude, longitude, region, continent,
        year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
        lag(min_temp_c, 3) OVER w AS prev_day_min_temp,
        lag(avg_temp_c, 3) OVER w AS prev_day_avg_temp,
        lag(max_temp_c, 3) OVER w AS prev_day_max_temp,
        avg(min_temp_c) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp,
        avg(min_temp_c) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp,
        lag(min_temp_c, 3) OVER w - lag(min_temp_c, 5) OVER w AS temp_trend,
        min_temp_c
    FROM ${capital_readings}
    WHERE record_rank <= 25
    WINDOW w AS (
        PARTITION BY station_id, city_name
        ORDER BY date NULLS FIRST, min_temp_c, avg_temp_c NULLS FIRST, max_temp_c NULLS FIRST,
            season NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
            region NULLS FIRST, continent NULLS FIRST
    )
)
SELECT *, if(year < 2011, 'train', 'test') AS side FROM history WHERE COLUMNS(*) IS NOT NULL
