-- Per continent and date over the current series: new cases, new deaths, reporting countries.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location, date
      ORDER BY loaded_at DESC, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
               iso_code DESC NULLS LAST, continent DESC NULLS LAST, population DESC NULLS LAST,
               total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn
    FROM epi_deaths
  ) WHERE rn = 1
)
SELECT continent, date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
       count(DISTINCT location) AS reporting_countries
FROM cur WHERE continent IS NOT NULL
GROUP BY continent, date
ORDER BY continent, date
