-- Daily cases per 100 people, every location.
SELECT location, date, population, total_cases,
       total_cases / NULLIF(population, 0) * 100 AS percent_population_infected
FROM epi_deaths
ORDER BY location, date
