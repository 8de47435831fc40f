-- Highest case count and infected share per (location, population).
SELECT location, population,
       max(total_cases) AS highest_infection_count,
       max(total_cases / NULLIF(population, 0)) * 100 AS percent_population_infected
FROM epi_deaths
GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST
