-- Typed people-group records.
SELECT PeopleID3, page_no, pos, fetched_at,
       lower(regexp_replace(ROL3, '^\s+|\s+$', '', 'g')) AS code,
       PrimaryLanguageName AS language_name,
       CASE WHEN regexp_full_match(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g'),
                                   '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN coalesce(try_cast(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0)
            ELSE CAST(0 AS DECIMAL(38,6)) END AS population
FROM people_groups
