-- Daily summed deaths per 100 summed cases of every location.
SELECT location, date, sum(new_deaths) / NULLIF(sum(new_cases), 0) * 100 AS mortality_rate
FROM epi_deaths
GROUP BY location, date
