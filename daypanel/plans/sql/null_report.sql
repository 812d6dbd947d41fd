WITH enriched AS (
    SELECT * EXCLUDE (capital) FROM ${joined_readings}
), filled AS (
    SELECT 'raw' AS stage, count(*) AS n_rows, count(COLUMNS(*)) FROM daily_weather
    UNION ALL BY NAME
    SELECT 'enriched' AS stage, count(*) AS n_rows, count(COLUMNS(*)) FROM enriched
    UNION ALL BY NAME
    SELECT 'after_cleaning' AS stage, count(*) AS n_rows, count(COLUMNS(*))
    FROM enriched WHERE min_temp_c IS NOT NULL
)
SELECT stage, column_name, n_rows, n_rows - n_filled AS n_null,
    n_null / nullif(n_rows, 0) AS null_share
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (stage, n_rows)) INTO NAME column_name VALUE n_filled)
