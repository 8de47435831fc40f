-- Where the rise of the reported total differs from the sum of the daily vaccinations.
WITH k AS (
  SELECT location, date, total_vaccinations AS total,
         CASE WHEN regexp_full_match(trim(new_vaccinations), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(new_vaccinations) AS BIGINT) END AS v
  FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date
      ORDER BY loaded_at DESC, total_vaccinations DESC NULLS LAST, new_vaccinations DESC NULLS LAST) AS rn
    FROM epi_vaccinations
  ) WHERE rn = 1
), spans AS (
  SELECT location, date, total, lag(date) OVER w AS previous_date, lag(total) OVER w AS previous_total
  FROM k WHERE total IS NOT NULL
  WINDOW w AS (PARTITION BY location ORDER BY date)
), r AS (
  SELECT s.location, s.date, s.previous_date, s.total - s.previous_total AS reported_rise,
         CAST(COALESCE(sum(k.v), 0) AS BIGINT) AS daily_sum,
         CAST(s.date - s.previous_date - count(k.v) AS BIGINT) AS unread_days
  FROM spans s LEFT JOIN k ON k.location = s.location AND k.date > s.previous_date AND k.date <= s.date
  WHERE s.previous_date IS NOT NULL
  GROUP BY s.location, s.date, s.previous_date, s.total, s.previous_total
)
SELECT *, reported_rise - daily_sum AS difference FROM r WHERE reported_rise - daily_sum <> 0
