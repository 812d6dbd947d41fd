WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_id, neighbour_id FROM ${station_distances} WHERE distance_km <= 25
), reached AS (
    SELECT station_id, station_id AS origin FROM ${station_positions}
    UNION
    SELECT neighbour_id, origin
    FROM reached JOIN links USING (station_id) WHERE origin < neighbour_id
), members AS (
    SELECT station_id, min(origin) AS network_id FROM reached GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS n_stations,
    (SELECT count(*) FROM links WHERE links.station_id = members.station_id) AS n_links
FROM members
