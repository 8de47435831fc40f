-- Countries' new cases and deaths summed, deaths per 100 cases.
SELECT sum(new_cases) AS total_cases,
       CAST(sum(CAST(trunc(new_deaths) AS BIGINT)) AS BIGINT) AS total_deaths,
       CAST(sum(CAST(trunc(new_deaths) AS BIGINT)) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS death_percentage
FROM epi_deaths
WHERE continent IS NOT NULL
