-- Cancellation percentage per arrival year and quarter.
WITH b AS (SELECT is_canceled, TRY_CAST(CASE WHEN regexp_full_match(trim(arrival_date_year), '[0-9]{1,4}') AND TRY_CAST(trim(arrival_date_year) AS INTEGER) BETWEEN 1 AND 9999 AND list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))) IS NOT NULL THEN printf('%04d-%02d-%02d', TRY_CAST(trim(arrival_date_year) AS INTEGER), list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))), arrival_date_day_of_month) END AS DATE) AS arrival_date FROM bookings)
SELECT CAST(year(arrival_date) AS INTEGER) AS year, CAST(quarter(arrival_date) AS INTEGER) AS quarter,
       CAST(count(*) FILTER (WHERE is_canceled = 1) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS cancellation_rate
FROM b
GROUP BY ALL
ORDER BY year NULLS FIRST, quarter NULLS FIRST
