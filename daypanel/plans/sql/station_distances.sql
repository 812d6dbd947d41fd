-- The great-circle distance between every two stations within a degree of latitude (111 km).
WITH stations AS ${station_positions}
SELECT a.station_id, b.station_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_km
FROM stations a JOIN stations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
WHERE a.station_id <> b.station_id
