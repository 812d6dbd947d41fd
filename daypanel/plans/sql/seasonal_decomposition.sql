WITH months AS (
    SELECT station_id, city_name, date_trunc('month', date)::DATE AS month_start,
        avg(min_temp_c) AS month_mean
    FROM ${daily_minima}
    GROUP BY 1, 2, 3
), trends AS (
    SELECT a.station_id, a.city_name, a.month_start, any_value(a.month_mean) AS month_mean,
        CASE WHEN count(*) = 13 THEN
            sum(b.month_mean / if(abs(datediff('month', a.month_start, b.month_start)) = 6, 24, 12))
        END AS trend
    FROM months a JOIN months b USING (station_id, city_name)
    WHERE abs(datediff('month', a.month_start, b.month_start)) <= 6
    GROUP BY 1, 2, 3
)
SELECT *,
    avg(month_mean - trend) OVER (PARTITION BY station_id, city_name, month(month_start))
        AS seasonal,
    month_mean - trend - seasonal AS remainder
FROM trends
