-- Latest record per PeopleID3; remaining ties by the whole row, NULL lowest.
SELECT PeopleID3, ROG3, PeopNameInCountry, ROL3, PrimaryLanguageName, PopulationPGAC, page_no, pos, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY PeopleID3 ORDER BY
      fetched_at DESC, page_no DESC, pos DESC, PeopleID3 DESC NULLS LAST, ROG3 DESC NULLS LAST,
      PeopNameInCountry DESC NULLS LAST, ROL3 DESC NULLS LAST, PrimaryLanguageName DESC NULLS LAST,
      PopulationPGAC DESC NULLS LAST) AS rn
  FROM people_groups
) WHERE rn = 1
