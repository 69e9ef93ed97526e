-- Exact distinct codes overall and per ROG3 (an exact count satisfies the approximate result).
WITH r AS (SELECT ROG3, lower(regexp_replace(ROL3, '^\s+|\s+$', '', 'g')) AS code FROM people_groups)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS country_code, count(DISTINCT code)::BIGINT AS approx_codes FROM r
UNION ALL
SELECT 'country', ROG3, count(DISTINCT code)::BIGINT FROM r GROUP BY ROG3
