SELECT model, side, count(*) AS n_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN min(min_temp_c) < max(min_temp_c)
        THEN 1 - avg(error * error) / var_pop(min_temp_c) END AS r2
FROM ${naive_forecasts}
GROUP BY 1, 2
