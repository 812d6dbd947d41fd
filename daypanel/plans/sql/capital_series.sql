-- The series registered under the name of their country's capital.
SELECT DISTINCT station_id, city_name
FROM cities JOIN countries ON cities.iso3 = countries.iso3 AND city_name = capital
WHERE station_id IS NOT NULL
