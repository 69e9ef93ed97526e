-- Records, distinct pages and unusable populations per UTC hour of fetch time.
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start,
       count(*)::BIGINT AS records, count(DISTINCT page_no)::BIGINT AS pages,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(PopulationPGAC, '^\s+|\s+$', '', 'g'),
                                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))::BIGINT AS bad_population
FROM people_groups GROUP BY 1
