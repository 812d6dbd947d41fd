SELECT station_id, city_name, model, count(*) AS n_rows,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN min(min_temp_c) < max(min_temp_c)
        THEN 1 - avg(error * error) / var_pop(min_temp_c) END AS r2,
    mae - min(mae) OVER (PARTITION BY station_id, city_name) <= 1e-9 AS is_best
FROM ${naive_forecasts}
WHERE side = 'test'
GROUP BY 1, 2, 3
