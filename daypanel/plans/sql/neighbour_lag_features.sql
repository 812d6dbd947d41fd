WITH minima AS ${station_minima}
SELECT d.station_id, d.date, d.min_temp_c, count(p.min_temp_c)::INT AS n_neighbours,
    weighted_avg(p.min_temp_c, 1 / greatest(distance_km, 1) ** 2) AS neighbour_prev_min
FROM minima d
LEFT JOIN ${nearest_stations} n ON n.station_id = d.station_id
LEFT JOIN minima p ON p.station_id = n.neighbour_id AND p.date = d.date - 1
GROUP BY 1, 2, 3
