-- Bindings of the chosen good response of each batch, in array order.
WITH p AS (
  SELECT page_id, batch_no, fetched_at, body FROM sparql_pages
  WHERE CASE WHEN http_status = 200 AND json_valid(body)
             THEN json_type(body) = 'OBJECT' AND coalesce(json_type(json_extract(body, '$.results.bindings')), '') = 'ARRAY'
             ELSE false END),
c AS (SELECT batch_no, json_extract(body, '$.results.bindings') AS arr FROM (
  SELECT batch_no, body, row_number() OVER (PARTITION BY batch_no ORDER BY fetched_at DESC, page_id DESC) AS rn FROM p) WHERE rn = 1),
b AS (SELECT batch_no, i AS position, json_extract(arr, '$[' || i || ']') AS e
      FROM c, range(CAST(json_array_length(arr) AS BIGINT)) t(i))
SELECT batch_no, CAST(position AS INTEGER) AS position,
       coalesce(json_extract_string(e, '$.iso.value'), '') AS iso,
       coalesce(json_extract_string(e, '$.wd.value'), '') AS wd,
       coalesce(json_extract_string(e, '$.wdLabel.value'), '') AS wdLabel,
       coalesce(json_extract_string(e, '$.egids.value'), '') AS egids,
       coalesce(json_extract_string(e, '$.egidsLabel.value'), '') AS egidsLabel,
       coalesce(json_extract_string(e, '$.writingSystem.value'), '') AS writingSystem,
       coalesce(json_extract_string(e, '$.writingSystemLabel.value'), '') AS writingSystemLabel,
       coalesce(json_extract_string(e, '$.familyLabel.value'), '') AS familyLabel
FROM b
