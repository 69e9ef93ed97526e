-- Codes holding at least 1% of all records, with exact counts.
WITH r AS (SELECT lower(regexp_replace(ROL3, '^\s+|\s+$', '', 'g')) AS code FROM people_groups),
c AS (SELECT code, count(*) AS n FROM r GROUP BY code)
SELECT code, n::BIGINT AS approx_records FROM c
WHERE code IS NOT NULL AND n >= 0.01 * (SELECT count(*) FROM r)
