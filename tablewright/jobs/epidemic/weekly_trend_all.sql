-- Weekly new cases and deaths of every location.
SELECT location,
       CAST(year(date) AS INTEGER) AS year,
       CAST((dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1 AS INTEGER) AS week_number,
       sum(new_cases) AS weekly_new_cases,
       sum(new_deaths) AS weekly_new_deaths
FROM epi_deaths
GROUP BY ALL
