-- Daily reports that fail a check, with the first failing check.
SELECT location, date, loaded_at, reason
FROM (
  SELECT *, CASE
    WHEN coalesce(new_cases < 0 OR new_deaths < 0, false) THEN 'negative_count'
    WHEN total_deaths IS NOT NULL AND NOT regexp_full_match(total_deaths, '[0-9]+') THEN 'bad_total_deaths'
    WHEN population IS NULL OR population <= 0 THEN 'missing_population'
  END AS reason
  FROM epi_deaths
)
WHERE reason IS NOT NULL
