-- Running vaccinations of the first country and their share of its population on its latest date.
WITH loc AS (
  SELECT min(location) AS l FROM epi_deaths WHERE continent IS NOT NULL
), kept AS (
  SELECT date, TRY_CAST(trim(new_vaccinations) AS BIGINT) AS v
  FROM epi_vaccinations
  WHERE location = (SELECT l FROM loc)
    AND regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
), pop AS (
  SELECT max(population) AS p
  FROM epi_deaths
  WHERE location = (SELECT l FROM loc)
    AND date = (SELECT max(date) FROM epi_deaths WHERE location = (SELECT l FROM loc))
)
SELECT date,
       CAST(sum(v) OVER (ORDER BY date) AS BIGINT) AS cumulative_vaccinations,
       CAST(sum(v) OVER (ORDER BY date) AS DOUBLE) / NULLIF((SELECT p FROM pop), 0) * 100 AS coverage_percentage
FROM kept
ORDER BY date
