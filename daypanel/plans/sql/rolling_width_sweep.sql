WITH histories AS (
    SELECT if(year(date) < 2010, 'train', 'test') AS side, min_temp_c,
        list_reverse(list(min_temp_c) OVER (
            PARTITION BY station_id,
                city_name ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
        )) AS latest_first
    FROM ${daily_minima}
), errors AS (
    SELECT side, unnest(range(1, 31))::INT AS width,
        unnest([list_avg(latest_first[:n]) FOR n IN range(1, 31)]) - min_temp_c AS error
    FROM histories WHERE len(latest_first) > 0
), scored AS (
    SELECT width, side, count(*) AS n_days, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
    FROM errors GROUP BY 1, 2
), tied AS (
    SELECT width FROM scored WHERE side = 'train' QUALIFY mae - min(mae) OVER () <= 1e-9
)
SELECT *, width IS NOT DISTINCT FROM (SELECT min(width) FROM tied) AS is_chosen FROM scored
