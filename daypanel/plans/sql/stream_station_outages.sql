WITH signs AS (
    SELECT *,
        coalesce(received_at > lag(received_at) OVER w + INTERVAL 48 HOUR, false) AS after_silence
    FROM (SELECT DISTINCT report_id, station_id, received_at FROM weather_feed)
    WINDOW w AS (PARTITION BY station_id ORDER BY received_at)
), numbered AS (
    SELECT *, sum(after_silence::INT) OVER (PARTITION BY station_id ORDER BY received_at) AS spell
    FROM signs
), spells AS (
    SELECT station_id, min(received_at) AS first_received, max(received_at) AS last_received,
        count(*) AS n_reports
    FROM numbered GROUP BY station_id, spell
)
SELECT *,
    (epoch_us(lead(first_received) OVER (PARTITION BY station_id ORDER BY first_received))
        - epoch_us(last_received)) // 1000000 AS silent_seconds
FROM spells
