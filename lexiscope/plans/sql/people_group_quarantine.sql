-- One row per fault of a people-group record.
WITH r AS (
  SELECT *, lower(regexp_replace(ROL3, '^\s+|\s+$', '', 'g')) AS code,
         regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g') AS pop
  FROM people_groups)
SELECT PeopleID3, page_no, pos, fetched_at, 'bad_code' AS reason, ROL3 AS raw
FROM r WHERE code IS NULL OR NOT regexp_full_match(code, '[a-z]{3}')
UNION ALL
SELECT PeopleID3, page_no, pos, fetched_at, 'bad_population' AS reason, PopulationPGAC AS raw
FROM r WHERE pop IS NOT NULL AND pop <> '' AND NOT regexp_full_match(pop, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
