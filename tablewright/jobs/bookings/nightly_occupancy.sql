-- Per hotel and night over current uncancelled bookings: rooms occupied, arrivals, revenue.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings
  ) WHERE rn = 1
), b AS (
  SELECT upper(rtrim(hotel)) AS hotel, TRY_CAST(CASE WHEN regexp_full_match(trim(arrival_date_year), '[0-9]{1,4}') AND TRY_CAST(trim(arrival_date_year) AS INTEGER) BETWEEN 1 AND 9999 AND list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))) IS NOT NULL THEN printf('%04d-%02d-%02d', TRY_CAST(trim(arrival_date_year) AS INTEGER), list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))), arrival_date_day_of_month) END AS DATE) AS arrival, adr,
         stays_in_week_nights + stays_in_weekend_nights AS nights
  FROM cur WHERE is_canceled = 0
), n AS (
  SELECT hotel, arrival, adr, unnest(range(nights)) AS i FROM b WHERE arrival IS NOT NULL AND nights > 0
)
SELECT hotel, CAST(arrival + CAST(i AS INTEGER) AS DATE) AS night, count(*) AS occupied_rooms,
       count(*) FILTER (WHERE i = 0) AS arrivals, sum(adr) AS room_revenue
FROM n
GROUP BY ALL
