-- Weekly totals per location (Monday weeks) of distinct rows that arrived before midnight UTC 21 days after the Monday.
WITH r AS (
  SELECT DISTINCT * FROM epi_deaths
), w AS (
  SELECT *, CAST(date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS DATE) AS week_start FROM r
)
SELECT location, week_start,
       sum(new_cases) AS weekly_new_cases,
       sum(new_deaths) AS weekly_new_deaths,
       count(*) AS counted_rows
FROM w
WHERE epoch(loaded_at) < (date_diff('day', DATE '1970-01-01', week_start) + 21) * 86400
GROUP BY location, week_start
