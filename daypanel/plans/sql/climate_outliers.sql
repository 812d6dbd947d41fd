WITH days AS (
    SELECT *, month(date) AS month FROM ${daily_minima}
), usual AS (
    SELECT station_id, city_name, month, quantile_cont(min_temp_c, 0.5) AS usual_min_temp,
        quantile_cont(min_temp_c, 0.25) AS q1, quantile_cont(min_temp_c, 0.75) AS q3,
        greatest(q3 - q1, 2) AS spread
    FROM days GROUP BY 1, 2, 3 HAVING count(*) >= 20
)
SELECT station_id, city_name, date, min_temp_c, usual_min_temp,
    CASE WHEN min_temp_c NOT BETWEEN -90 AND 60 THEN 'impossible'
        WHEN (min_temp_c - 32) * 5 / 9 BETWEEN q1 - 1.5 * spread - 1e-9 AND q3 + 1.5 * spread + 1e-9
            THEN 'fahrenheit'
        ELSE 'unexplained' END AS cause
FROM days JOIN usual USING (station_id, city_name, month)
WHERE min_temp_c NOT BETWEEN q1 - 3 * spread - 1e-9 AND q3 + 3 * spread + 1e-9
