SELECT run_id, e.key::INT + 1 AS feature_rank,
    CASE WHEN json_type(e.value, '$.feature') = 'VARCHAR'
        THEN json_extract_string(e.value, '$.feature') END AS feature,
    CASE WHEN json_type(e.value, '$.importance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND isfinite(try_cast(json_extract(e.value, '$.importance') AS DOUBLE))
        THEN try_cast(json_extract(e.value, '$.importance') AS DOUBLE) END AS importance
FROM ${readable_documents} d, json_each(document, '$.feature_importance') e
WHERE json_type(document, '$.feature_importance') = 'ARRAY' AND try_cast(e.key AS INT) < 10
