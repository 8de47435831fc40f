-- Weekly new cases and deaths of the first country; weeks start on Sunday, 1 January is in week 1.
SELECT location,
       CAST((dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1 AS INTEGER) AS week_number,
       CAST(year(date) AS INTEGER) AS year,
       sum(new_cases) AS weekly_new_cases,
       sum(new_deaths) AS weekly_new_deaths
FROM epi_deaths
WHERE location = (SELECT min(location) FROM epi_deaths WHERE continent IS NOT NULL)
GROUP BY ALL
ORDER BY year, week_number
