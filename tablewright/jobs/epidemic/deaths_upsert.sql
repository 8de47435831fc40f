-- Current daily series: per (location, date) the latest arrival, then larger counts, NULL lowest.
SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location, date
    ORDER BY loaded_at DESC, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
             iso_code DESC NULLS LAST, continent DESC NULLS LAST, population DESC NULLS LAST,
             total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn
  FROM epi_deaths
)
WHERE rn = 1
