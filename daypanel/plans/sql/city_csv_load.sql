WITH split AS (
    SELECT line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){5}') AS well_formed,
        [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS f
    FROM city_lines
    WHERE line_text NOT IN ('', 'station_id,city_name,iso3,latitude,longitude')
), judged AS (
    SELECT line_id, f,
        CASE WHEN NOT well_formed THEN 'malformed'
            WHEN f[1] IS NULL OR f[2] IS NULL THEN 'no_key'
            WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
                OR NOT regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
            WHEN abs(try_cast(f[4] AS DOUBLE)) > 90
                OR abs(try_cast(f[5] AS DOUBLE)) > 180 THEN 'out_of_range'
            ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, f[1] AS station_id, f[2] AS city_name, f[3] AS iso3,
    f[4]::DOUBLE AS latitude, f[5]::DOUBLE AS longitude
FROM (SELECT line_id, status, CASE WHEN status = 'ok' THEN f END AS f FROM judged)
