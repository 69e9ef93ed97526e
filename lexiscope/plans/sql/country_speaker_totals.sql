-- Per ROG3 country: distinct groups, distinct codes and total population.
WITH r AS (
  SELECT ROG3, PeopleID3, lower(regexp_replace(ROL3, '^\s+|\s+$', '', 'g')) AS code,
         CASE WHEN regexp_full_match(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN coalesce(try_cast(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0)
              ELSE CAST(0 AS DECIMAL(38,6)) END AS population
  FROM people_groups)
SELECT ROG3 AS country_code, count(DISTINCT PeopleID3)::BIGINT AS groups, count(DISTINCT code)::BIGINT AS languages,
       trunc(sum(population))::BIGINT AS population
FROM r GROUP BY ROG3
