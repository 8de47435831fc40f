-- Countries' readable vaccinations per date with a running total over all dates.
WITH daily AS (
  SELECT date, sum(TRY_CAST(trim(new_vaccinations) AS BIGINT)) AS d
  FROM epi_vaccinations
  WHERE continent IS NOT NULL AND regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
  GROUP BY date
)
SELECT date, CAST(d AS BIGINT) AS daily_vaccinations,
       CAST(sum(d) OVER (ORDER BY date) AS BIGINT) AS cumulative_vaccinations
FROM daily
ORDER BY date
