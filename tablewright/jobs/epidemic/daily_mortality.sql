-- Daily summed deaths per 100 summed cases of the first country.
SELECT date, sum(new_deaths) / NULLIF(sum(new_cases), 0) * 100 AS mortality_rate
FROM epi_deaths
WHERE location = (SELECT min(location) FROM epi_deaths WHERE continent IS NOT NULL)
GROUP BY date
ORDER BY date
