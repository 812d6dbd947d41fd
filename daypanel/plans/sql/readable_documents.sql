-- The runs whose body is one complete JSON object.
SELECT run_id, document
FROM (SELECT run_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM run_documents)
WHERE json_type(document) = 'OBJECT'
