SELECT station_id, city_name, date + 1 AS gap_start, lead(date) OVER w - 1 AS gap_end,
    (lead(date) OVER w - date - 1)::INT AS n_missing,
    min_temp_c AS min_before, lead(min_temp_c) OVER w AS min_after
FROM ${daily_minima}
WINDOW w AS (PARTITION BY station_id, city_name ORDER BY date)
QUALIFY n_missing > 0
