-- Per location the delay of 0 to 42 days at which deaths follow cases best, and deaths per 100 cases then.
WITH cur AS (
  SELECT location, date, new_cases, new_deaths FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn FROM epi_deaths
  ) WHERE rn = 1
), p AS (
  SELECT a.location, CAST(b.date - a.date AS INTEGER) AS delay, a.new_cases, b.new_deaths
  FROM cur a JOIN cur b ON a.location = b.location AND b.date - a.date BETWEEN 0 AND 42
  WHERE a.new_cases IS NOT NULL AND b.new_deaths IS NOT NULL
), c AS (
  SELECT location, delay, round(corr(new_cases, new_deaths), 9) AS correlation, count(*) AS paired_days,
         sum(new_deaths) / NULLIF(sum(new_cases), 0) * 100 AS deaths_per_100_cases
  FROM p GROUP BY ALL
  HAVING min(new_cases) < max(new_cases) AND min(new_deaths) < max(new_deaths)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY correlation DESC, delay) AS rn FROM c
)
SELECT l.location, delay AS delay_days, correlation, paired_days, deaths_per_100_cases
FROM (SELECT DISTINCT location FROM epi_deaths) l LEFT JOIN best ON best.location = l.location AND rn = 1
