WITH points AS (
    SELECT *, unnest(range(-180, 180))::INT AS grid_lon
    FROM ${station_positions} s
    JOIN (SELECT unnest(range(-89, 90))::INT AS grid_lat) ON abs(grid_lat - latitude) < 1
), distances AS (
    SELECT station_id, grid_lat, grid_lon,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(grid_lat - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(grid_lat))
                * sin(radians(grid_lon - longitude) / 2) ** 2
        ))) AS distance_km
    FROM points
)
SELECT grid_lat, grid_lon, date, count(*) AS n_stations,
    weighted_avg(min_temp_c, 1 / greatest(distance_km, 1) ** 2) AS min_temp_c
FROM distances JOIN ${station_minima} m USING (station_id)
WHERE distance_km <= 100
GROUP BY 1, 2, 3
