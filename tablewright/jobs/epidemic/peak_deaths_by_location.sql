-- Numeric maximum of the cumulative death count per country.
SELECT location, max(CAST(total_deaths AS BIGINT)) AS total_death_count
FROM epi_deaths
WHERE continent IS NOT NULL
GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
