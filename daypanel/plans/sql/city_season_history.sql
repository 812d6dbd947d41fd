SELECT DISTINCT ON (city_name, season, date) city_name, season, date,
    count(*) OVER today AS n_rows, avg(min_temp_c) OVER today AS day_mean,
    count(*) OVER earlier AS n_prior, avg(min_temp_c) OVER earlier AS prior_mean
FROM (SELECT city_name, season, date::DATE AS date, min_temp_c FROM daily_weather)
WHERE COLUMNS(*) IS NOT NULL
WINDOW today AS (PARTITION BY city_name, season, date),
    earlier AS (
        PARTITION BY city_name, season ORDER BY date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
