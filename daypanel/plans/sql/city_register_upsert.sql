WITH changes AS (
    SELECT * FROM ${city_csv_load} WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY station_id, city_name ORDER BY line_id DESC) = 1
)
SELECT station_id, city_name, iso3, latitude, longitude, 'kept' AS origin, NULL::BIGINT AS line_id
FROM cities ANTI JOIN changes USING (station_id, city_name)
UNION ALL
SELECT station_id, city_name, iso3, latitude, longitude,
    if(
        EXISTS (FROM cities c WHERE c.station_id = n.station_id AND c.city_name = n.city_name),
        'updated', 'inserted'
    ),
    line_id
FROM changes n
