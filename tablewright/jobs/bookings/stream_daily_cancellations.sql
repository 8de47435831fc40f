-- Current bookings and cancellations per arrival date.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings
  ) WHERE rn = 1
)
SELECT TRY_CAST(CASE WHEN regexp_full_match(trim(arrival_date_year), '[0-9]{1,4}') AND TRY_CAST(trim(arrival_date_year) AS INTEGER) BETWEEN 1 AND 9999 AND list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))) IS NOT NULL THEN printf('%04d-%02d-%02d', TRY_CAST(trim(arrival_date_year) AS INTEGER), list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))), arrival_date_day_of_month) END AS DATE) AS arrival_date, count(*) AS total_bookings,
       count(*) FILTER (WHERE is_canceled = 1) AS total_cancellations
FROM cur GROUP BY ALL
