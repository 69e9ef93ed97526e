-- Glottocodes seen under two or more distinct paths.
WITH f AS (SELECT string_split(path, '/')[-2] AS glottocode, path, modified_at, body FROM languoid_files),
cur AS (
  SELECT glottocode, path AS current_path FROM (
    SELECT glottocode, path, row_number() OVER (PARTITION BY glottocode ORDER BY modified_at DESC, path DESC, body DESC) AS rn
    FROM f) WHERE rn = 1)
SELECT g.glottocode, g.n_paths, cur.current_path, g.first_seen
FROM (SELECT glottocode, count(DISTINCT path)::BIGINT AS n_paths, min(modified_at) AS first_seen
      FROM f GROUP BY glottocode HAVING count(DISTINCT path) >= 2) g
JOIN cur ON g.glottocode IS NOT DISTINCT FROM cur.glottocode
