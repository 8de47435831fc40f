-- Countries joined to vaccinations; running total per location with unreadable values as 0.
WITH c AS (
  SELECT continent, location, date, population FROM epi_deaths WHERE continent IS NOT NULL
), v AS (
  SELECT location, date, new_vaccinations,
         COALESCE(CASE WHEN regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END, 0) AS v
  FROM epi_vaccinations
), j AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, v.v
  FROM c JOIN v ON c.location = v.location AND c.date = v.date
)
SELECT continent, location, date, population, new_vaccinations,
       CAST(sum(v) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_people_vaccinated,
       CAST(sum(v) OVER (PARTITION BY location ORDER BY date) AS DOUBLE) / NULLIF(population, 0) * 100
         AS vaccination_coverage_percentage
FROM j
ORDER BY location, date
