WITH features AS ${network_features},
lines AS (
    SELECT station_id, city_name, count(*) AS n_train,
        regr_intercept(min_temp_c, prev_day_avg_temp) AS intercept,
        regr_slope(min_temp_c, prev_day_avg_temp) AS slope
    FROM features WHERE year < 2010
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND count(DISTINCT prev_day_avg_temp) > 1
)
SELECT station_id, city_name, n_train, count(min_temp_c) AS n_test, intercept, slope,
    avg(abs(intercept + slope * prev_day_avg_temp - min_temp_c)) AS test_mae,
    avg(abs(prev_day_min_temp - min_temp_c)) AS persistence_mae
FROM lines LEFT JOIN (FROM features WHERE year >= 2010) test USING (station_id, city_name)
GROUP BY ALL
