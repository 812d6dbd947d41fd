WITH numbered AS (
    SELECT *,
        date - row_number() OVER (PARTITION BY station_id, city_name ORDER BY date)::INT AS run
    FROM ${daily_minima}
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, city_name, run) AS run_length FROM numbered
)
SELECT station_id, city_name, sum(n_readings)::BIGINT AS n_rows, count(*) AS n_days,
    min(date) AS first_day, max(date) AS last_day,
    count(*) FILTER (year(date) < 2010) AS n_train_days,
    count(*) FILTER (year(date) >= 2010) AS n_test_days,
    count(*) / (max(date) - min(date) + 1) AS coverage, max(run_length) AS longest_run
FROM runs
GROUP BY 1, 2
