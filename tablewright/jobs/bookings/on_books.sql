-- Bookings on the books 90, 60, 30 and 7 days before each arrival date, and those that stand now.
WITH versions AS (
  SELECT booking_id, updated_at, is_canceled FROM bookings
), cancelled AS (
  SELECT booking_id, CAST(min(updated_at) AS DATE) AS cancelled_on FROM versions v
  WHERE is_canceled = 1 AND NOT EXISTS (
    SELECT 1 FROM versions later WHERE later.booking_id = v.booking_id AND later.updated_at > v.updated_at AND later.is_canceled = 0)
  GROUP BY booking_id
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings
  ) WHERE rn = 1
), b AS (
  SELECT upper(rtrim(hotel)) AS hotel, lead_time, is_canceled, CASE WHEN is_canceled = 1 THEN cancelled_on END AS cancelled_on,
         TRY_CAST(CASE WHEN regexp_full_match(trim(arrival_date_year), '[0-9]{1,4}') AND TRY_CAST(trim(arrival_date_year) AS INTEGER) BETWEEN 1 AND 9999 AND list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))) IS NOT NULL THEN printf('%04d-%02d-%02d', TRY_CAST(trim(arrival_date_year) AS INTEGER), list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))), arrival_date_day_of_month) END AS DATE) AS arrival_date
  FROM cur LEFT JOIN cancelled USING (booking_id)
)
SELECT hotel, arrival_date,
       count(*) FILTER (WHERE lead_time >= 90 AND (is_canceled = 0 OR cancelled_on > arrival_date - 90)) AS on_books_90,
       count(*) FILTER (WHERE lead_time >= 60 AND (is_canceled = 0 OR cancelled_on > arrival_date - 60)) AS on_books_60,
       count(*) FILTER (WHERE lead_time >= 30 AND (is_canceled = 0 OR cancelled_on > arrival_date - 30)) AS on_books_30,
       count(*) FILTER (WHERE lead_time >= 7 AND (is_canceled = 0 OR cancelled_on > arrival_date - 7)) AS on_books_7,
       count(*) FILTER (WHERE is_canceled = 0) AS standing_bookings
FROM b WHERE arrival_date IS NOT NULL
GROUP BY ALL
