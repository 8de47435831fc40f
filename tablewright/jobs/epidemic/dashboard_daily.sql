-- Current daily rows of countries with seven-day means and vaccinations so far.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date
      ORDER BY loaded_at DESC, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST,
               population DESC NULLS LAST, continent DESC NULLS LAST) AS rn
    FROM epi_deaths WHERE continent IS NOT NULL
  ) WHERE rn = 1
), raw AS (
  SELECT location, date, loaded_at, COALESCE(CASE WHEN regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END, 0) AS v
  FROM epi_vaccinations
), v AS (
  SELECT location, date, v FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC, v DESC) AS rn FROM raw
  ) WHERE rn = 1
), t AS (
  SELECT continent, location, date, population, new_cases, new_deaths,
         avg(new_cases) OVER w AS average_new_cases, avg(new_deaths) OVER w AS average_new_deaths,
         CAST(COALESCE((SELECT sum(v.v) FROM v WHERE v.location = d.location AND v.date <= d.date), 0) AS BIGINT)
           AS vaccinations_so_far
  FROM d
  WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT *, CAST(vaccinations_so_far AS DOUBLE) / NULLIF(population, 0) * 100 AS vaccinations_percentage FROM t
