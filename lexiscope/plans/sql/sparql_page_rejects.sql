-- Unusable saved responses and batches without any good response.
WITH p AS (
  SELECT page_id, batch_no,
         CASE WHEN http_status <> 200 THEN 'http_status'
              WHEN NOT json_valid(body) THEN 'malformed_json'
              WHEN json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(json_extract(body, '$.results.bindings')), '') <> 'ARRAY' THEN 'wrong_shape'
         END AS reason
  FROM sparql_pages)
SELECT page_id, batch_no, reason FROM p WHERE reason IS NOT NULL
UNION ALL
SELECT CAST(NULL AS BIGINT), batch_no, 'batch_missing' FROM p GROUP BY batch_no HAVING count(*) FILTER (WHERE reason IS NULL) = 0
