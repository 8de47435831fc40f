-- Daily deaths per 100 cases for countries whose name contains the first country's name in capitals.
SELECT location, date, total_cases,
       CAST(total_deaths AS BIGINT) AS total_deaths,
       CAST(total_deaths AS BIGINT)::DOUBLE / NULLIF(total_cases, 0) * 100 AS death_percentage
FROM epi_deaths
WHERE continent IS NOT NULL
  AND contains(lower(location), lower((SELECT upper(min(location)) FROM epi_deaths WHERE continent IS NOT NULL)))
ORDER BY location, date
