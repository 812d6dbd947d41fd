-- The last report about each reading, withdrawals included.
SELECT * FROM weather_feed
WHERE city_name IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, city_name, date ORDER BY received_at DESC, report_id DESC
) = 1
