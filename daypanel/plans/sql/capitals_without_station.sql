WITH paired AS (
    SELECT k.iso3, capital, station_id, city_name = capital AS same,
        lower(nfc_normalize(trim(city_name, ' '))) = lower(nfc_normalize(trim(capital, ' ')))
            AS near
    FROM countries k LEFT JOIN cities c ON c.iso3 = k.iso3 AND station_id IS NOT NULL
    WHERE k.iso3 IS NOT NULL AND capital IS NOT NULL
)
SELECT iso3, capital, count(DISTINCT station_id) AS n_stations,
    count(DISTINCT station_id) FILTER (near) AS n_near,
    min(station_id) FILTER (near) AS near_station_id
FROM paired
GROUP BY 1, 2
HAVING count(*) FILTER (same) = 0
