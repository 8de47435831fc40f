-- Countries joined to vaccinations; running total NULL until the first value, blank text is 0.
WITH c AS (
  SELECT continent, location, date, population FROM epi_deaths WHERE continent IS NOT NULL
), v AS (
  SELECT location, date, new_vaccinations,
         CASE WHEN trim(new_vaccinations) = '' THEN 0
              WHEN regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END AS v
  FROM epi_vaccinations
)
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       CAST(sum(v.v) OVER (PARTITION BY c.location ORDER BY c.date) AS BIGINT) AS rolling_people_vaccinated
FROM c JOIN v ON c.location = v.location AND c.date = v.date
