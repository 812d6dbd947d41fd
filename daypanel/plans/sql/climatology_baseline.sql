WITH days AS (
    SELECT *, month(date) AS month,
        lag(min_temp_c) OVER (PARTITION BY station_id, city_name ORDER BY date) AS previous
    FROM ${daily_minima}
), normals AS (
    SELECT station_id, city_name, month, avg(min_temp_c) AS normal
    FROM days WHERE year(date) < 2010 GROUP BY 1, 2, 3
)
SELECT station_id, city_name, count(*) AS n_days, avg(abs(normal - min_temp_c)) AS climatology_mae,
    avg(normal - min_temp_c) AS bias, avg(abs(previous - min_temp_c)) AS persistence_mae
FROM days JOIN normals USING (station_id, city_name, month)
WHERE year(date) >= 2010
GROUP BY 1, 2
