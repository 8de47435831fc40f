-- Start, peak and end of each wave per location: high days at most 14 days apart.
WITH cur AS (
  SELECT location, date, new_cases, population FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC, new_cases DESC NULLS LAST, population DESC NULLS LAST) AS rn FROM epi_deaths
  ) WHERE rn = 1
), w AS (
  SELECT *, sum(new_cases) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS weekly
  FROM cur
), h AS (
  SELECT location, date, weekly, date - lag(date) OVER (PARTITION BY location ORDER BY date) AS gap
  FROM w WHERE weekly * 2000 >= population AND population <> 0
), n AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 14) OVER (PARTITION BY location ORDER BY date) AS wave FROM h
), s AS (
  SELECT location, min(date) AS start_date, max(date) AS end_date, first(date ORDER BY weekly DESC, date) AS peak_date,
         max(weekly) AS peak_weekly_cases
  FROM n GROUP BY location, wave
)
SELECT *, (SELECT sum(new_cases) FROM cur WHERE cur.location = s.location AND cur.date BETWEEN start_date AND end_date) AS wave_cases
FROM s
