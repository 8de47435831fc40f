-- Per location: rows, rows arriving 3 or more days after their day began, their share, longest delay.
WITH d AS (
  SELECT location,
         CAST(floor((epoch(loaded_at) - date_diff('day', DATE '1970-01-01', date) * 86400) / 86400) AS INTEGER) AS delay
  FROM epi_deaths
)
SELECT location, count(*) AS report_rows, count(*) FILTER (WHERE delay >= 3) AS late_rows,
       CAST(count(*) FILTER (WHERE delay >= 3) AS DOUBLE) / count(*) * 100 AS late_percentage,
       max(delay) AS max_delay_days
FROM d GROUP BY location
