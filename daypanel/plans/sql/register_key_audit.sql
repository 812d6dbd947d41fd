SELECT 'cities' AS table_name, station_id AS code, city_name, count(*) AS n_rows,
    count(DISTINCT (latitude, longitude, iso3)) AS n_versions
FROM cities WHERE station_id IS NOT NULL AND city_name IS NOT NULL
GROUP BY station_id, city_name HAVING count(*) > 1
UNION ALL
SELECT 'countries', iso3, '', count(*), count(DISTINCT (region, continent))
FROM countries WHERE iso3 IS NOT NULL
GROUP BY iso3 HAVING count(*) > 1
