SELECT station_id,
    row_number() OVER (
        PARTITION BY station_id ORDER BY round(distance_km * 1000), neighbour_id
    )::INT AS neighbour_rank,
    neighbour_id, distance_km
FROM ${station_distances}
WHERE distance_km <= 100
QUALIFY neighbour_rank <= 3
