-- Per lookup batch: tries, failures, latest status, usability and bindings of the chosen page.
WITH p AS (
  SELECT page_id, batch_no, fetched_at, http_status,
         CASE WHEN http_status = 200 AND json_valid(body)
              THEN json_type(body) = 'OBJECT' AND coalesce(json_type(json_extract(body, '$.results.bindings')), '') = 'ARRAY'
              ELSE false END AS good,
         CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS body
  FROM sparql_pages),
last AS (SELECT batch_no, http_status FROM (
  SELECT batch_no, http_status, row_number() OVER (PARTITION BY batch_no ORDER BY fetched_at DESC, page_id DESC) AS rn FROM p) WHERE rn = 1),
chosen AS (SELECT batch_no, CASE WHEN body IS NOT NULL THEN json_array_length(json_extract(body, '$.results.bindings')) END AS n FROM (
  SELECT batch_no, body, row_number() OVER (PARTITION BY batch_no ORDER BY fetched_at DESC, page_id DESC) AS rn FROM p WHERE good) WHERE rn = 1)
SELECT a.batch_no, a.tries, a.failed, last.http_status AS last_status, a.usable, coalesce(chosen.n, 0)::BIGINT AS bindings
FROM (SELECT batch_no, count(*)::BIGINT AS tries, count(*) FILTER (WHERE NOT good)::BIGINT AS failed, bool_or(good) AS usable
      FROM p GROUP BY batch_no) a
JOIN last USING (batch_no) LEFT JOIN chosen USING (batch_no)
