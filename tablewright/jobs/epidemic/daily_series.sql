-- Countries' daily series, by location and date.
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM epi_deaths
WHERE continent IS NOT NULL
ORDER BY location, date
