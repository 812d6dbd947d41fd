WITH slots AS (
    SELECT column_name, label,
        10 + row_number() OVER (
            ORDER BY list_position(['city_name', 'season', 'region', 'continent'], column_name),
                label_index
        )::INT AS slot
    FROM ${category_index} WHERE seen
)
SELECT station_id, city_name, date,
    coalesce(
        COLUMNS('^(l.*itude|year|month|day|prev_.*|rolling_.*|temp_trend)$') / nullif(
            stddev_samp(COLUMNS('^(l.*itude|year|month|day|prev_.*|rolling_.*|temp_trend)$'))
                FILTER (year < 2010) OVER (),
            0
        ),
        0
    ) AS 'scaled_\1',
    (SELECT slot FROM slots
        WHERE column_name = 'city_name' AND label = city_name) AS city_name_slot,
    (SELECT slot FROM slots WHERE column_name = 'season' AND label = season) AS season_slot,
    (SELECT slot FROM slots WHERE column_name = 'region' AND label = region) AS region_slot,
    (SELECT slot FROM slots
        WHERE column_name = 'continent' AND label = continent) AS continent_slot,
    (SELECT 11 + count(*)::INT FROM slots) AS vector_size
FROM ${network_features}
