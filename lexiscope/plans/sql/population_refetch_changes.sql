-- People groups fetched at two or more times whose parsed population took more than one value.
WITH rows AS (
  SELECT PeopleID3, fetched_at, page_no, pos,
         CASE WHEN regexp_full_match(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN coalesce(try_cast(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0)
              ELSE CAST(0 AS DECIMAL(38,6)) END AS population,
         lower(regexp_replace(ROL3, '^\s+|\s+$', '', 'g')) AS code,
         ROG3 AS country
  FROM people_groups
  WHERE PeopleID3 IS NOT NULL AND fetched_at IS NOT NULL
), ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY PeopleID3 ORDER BY fetched_at, page_no NULLS FIRST, pos NULLS FIRST,
                            population, code NULLS FIRST, country NULLS FIRST) AS up,
         row_number() OVER (PARTITION BY PeopleID3 ORDER BY fetched_at DESC, page_no DESC NULLS LAST,
                            pos DESC NULLS LAST, population DESC, code DESC NULLS LAST,
                            country DESC NULLS LAST) AS down,
         count(*) OVER (PARTITION BY PeopleID3) AS fetches,
         min(population) OVER (PARTITION BY PeopleID3) AS low_population,
         max(population) OVER (PARTITION BY PeopleID3) AS high_population
  FROM rows
)
SELECT l.PeopleID3, l.country AS country_code, l.code AS iso639_3, l.fetches,
       f.fetched_at AS first_fetched_at, f.population AS first_population,
       l.fetched_at AS last_fetched_at, l.population AS last_population,
       l.low_population, l.high_population, l.population - f.population AS change
FROM ordered l JOIN ordered f ON f.PeopleID3 = l.PeopleID3 AND f.up = 1
WHERE l.down = 1 AND f.fetched_at < l.fetched_at AND l.low_population < l.high_population
