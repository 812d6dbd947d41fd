WITH judged AS (
    SELECT model, continent, min_temp_c < 0 AS frost, round(prediction, 6) < 0 AS warned
    FROM ${naive_forecasts} WHERE side = 'test'
)
SELECT model, continent, count(*) AS n_days,
    count(*) FILTER (frost AND warned) AS n_hits,
    count(*) FILTER (frost AND NOT warned) AS n_misses,
    count(*) FILTER (warned AND NOT frost) AS n_false_alarms,
    avg(warned::INT) FILTER (frost) AS hit_rate,
    avg((NOT frost)::INT) FILTER (warned) AS false_alarm_ratio,
    avg((frost AND warned)::INT) FILTER (frost OR warned) AS threat_score
FROM judged
GROUP BY 1, 2
