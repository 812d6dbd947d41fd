WITH minima AS ${daily_minima}
SELECT d.station_id, d.city_name, lag_days, count(*) AS n_pairs,
    CASE WHEN min(d.min_temp_c) < max(d.min_temp_c) AND min(p.min_temp_c) < max(p.min_temp_c)
        THEN corr(d.min_temp_c, p.min_temp_c) END AS correlation
FROM (SELECT *, unnest([1, 2, 3, 7, 14, 30, 365]) AS lag_days FROM minima) d
JOIN minima p
    ON p.station_id = d.station_id AND p.city_name = d.city_name AND p.date = d.date - lag_days
GROUP BY 1, 2, 3
HAVING count(*) >= 30
