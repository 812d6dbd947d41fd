WITH minima AS ${daily_minima}
SELECT d.station_id, d.city_name, d.date, d.min_temp_c,
    min(p.min_temp_c) FILTER (back = 1) AS prev_day_min_temp,
    avg(p.min_temp_c) FILTER (back <= 7) AS rolling_7d_min_temp,
    avg(p.min_temp_c) AS rolling_30d_min_temp,
    prev_day_min_temp - min(p.min_temp_c) FILTER (back = 2) AS temp_trend,
    (count(p.min_temp_c) FILTER (back <= 7))::INT AS n_days_7,
    count(p.min_temp_c)::INT AS n_days_30
FROM (SELECT *, unnest(range(1, 31))::INT AS back FROM minima) d
LEFT JOIN minima p
    ON p.station_id = d.station_id AND p.city_name = d.city_name AND p.date = d.date - back
GROUP BY 1, 2, 3, 4
