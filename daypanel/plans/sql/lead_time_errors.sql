WITH days AS (
    SELECT *, month(date) AS month FROM ${daily_minima}
), normals AS (
    SELECT station_id, city_name, month, avg(min_temp_c) AS normal
    FROM days WHERE year(date) < 2010 GROUP BY 1, 2, 3
), issued AS (
    SELECT station_id, city_name, lead_days, date + lead_days AS date, min_temp_c AS prediction
    FROM days, unnest([1, 2, 3, 5, 7, 14]) leads(lead_days)
)
SELECT lead_days, count(*) AS n_days, avg(abs(prediction - min_temp_c)) AS persistence_mae,
    avg(abs(normal - min_temp_c)) AS climatology_mae,
    1 - persistence_mae / nullif(climatology_mae, 0) AS skill
FROM days
JOIN normals USING (station_id, city_name, month)
JOIN issued USING (station_id, city_name, date)
WHERE year(date) >= 2010
GROUP BY 1
