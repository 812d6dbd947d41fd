WITH leaves AS (
    SELECT run_id, replace(m.key, '_', ' ') AS model,
        json_extract(m.value, '$.test.mae') AS mae,
        json_extract(m.value, '$.test.rmse') AS rmse,
        json_extract(m.value, '$.test.r2') AS r2,
        json_extract(document, '$.best_params.maxIter') AS max_iter,
        json_extract(document, '$.best_params.maxDepth') AS max_depth,
        json_extract(document, '$.best_params.stepSize') AS step_size
    FROM ${readable_documents} d, json_each(document, '$.models') m
    WHERE json_type(document, '$.models') = 'OBJECT'
), typed AS (
    SELECT run_id, model,
        CASE WHEN json_type(COLUMNS('^(mae|rmse|r2|step_size)$')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(try_cast(COLUMNS('^(mae|rmse|r2|step_size)$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(mae|rmse|r2|step_size)$') AS DOUBLE) END AS '\1',
        CASE WHEN json_type(COLUMNS('^(max_.*)')) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(COLUMNS('^(max_.*)') AS INT) END AS '\1'
    FROM leaves
)
SELECT run_id, model, mae, rmse, r2, max_iter, max_depth, step_size,
    row_number() OVER (PARTITION BY run_id ORDER BY mae NULLS LAST, model)::INT AS mae_rank
FROM typed
