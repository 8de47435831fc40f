-- Per hotel and arrival month over current uncancelled bookings: bookings, mean rate, room nights.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings
  ) WHERE rn = 1
), b AS (
  SELECT upper(trim(hotel)) AS hotel, TRY_CAST(CASE WHEN regexp_full_match(trim(arrival_date_year), '[0-9]{1,4}') AND TRY_CAST(trim(arrival_date_year) AS INTEGER) BETWEEN 1 AND 9999 AND list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))) IS NOT NULL THEN printf('%04d-%02d-%02d', TRY_CAST(trim(arrival_date_year) AS INTEGER), list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))), arrival_date_day_of_month) END AS DATE) AS arrival_date, adr,
         stays_in_week_nights + stays_in_weekend_nights AS nights
  FROM cur WHERE is_canceled = 0
)
SELECT hotel, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
       count(*) AS bookings, avg(adr) AS average_adr, CAST(sum(nights) AS BIGINT) AS room_nights
FROM b WHERE arrival_date IS NOT NULL
GROUP BY ALL
ORDER BY hotel, year, month
