WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY station_id, city_name ORDER BY date) AS n,
        count(*) OVER (PARTITION BY station_id, city_name) AS n_days
    FROM ${daily_minima}
), walk AS (
    SELECT station_id, city_name, unnest(range(1, 11)) / 10 AS alpha, n, n_days,
        year(date) < 2010 AS early, min_temp_c AS level, NULL::DOUBLE AS miss
    FROM days WHERE n = 1
    UNION ALL
    SELECT d.station_id, d.city_name, alpha, d.n, d.n_days, year(date) < 2010,
        alpha * min_temp_c + (1 - alpha) * level, abs(min_temp_c - level)
    FROM walk w JOIN days d
        ON d.station_id = w.station_id AND d.city_name = w.city_name AND d.n = w.n + 1
), scored AS (
    SELECT station_id, city_name, alpha,
        count(miss) FILTER (early) AS n_train, count(miss) FILTER (NOT early) AS n_test,
        avg(miss) FILTER (early) AS train_mae, avg(miss) FILTER (NOT early) AS test_mae,
        any_value(level) FILTER (n = n_days) AS next_prediction
    FROM walk GROUP BY 1, 2, 3 HAVING n_train > 0
    QUALIFY train_mae - min(train_mae) OVER (PARTITION BY station_id, city_name) <= 1e-9
)
SELECT * FROM scored QUALIFY alpha = min(alpha) OVER (PARTITION BY station_id, city_name)
