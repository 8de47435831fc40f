-- Highest single cumulative death count per continent.
SELECT continent, max(CAST(total_deaths AS BIGINT)) AS total_death_count
FROM epi_deaths
WHERE continent IS NOT NULL
GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
