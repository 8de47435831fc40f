-- Share of bookings still uncancelled by days since booking, with bookings at risk until they leave.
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
), d AS (
  SELECT hotel, is_canceled,
         least(greatest(CASE WHEN is_canceled = 1 THEN cancelled_on
                             ELSE least(arrival_date, (SELECT CAST(max(updated_at) AS DATE) FROM bookings)) END
                        - (arrival_date - lead_time), 0), lead_time) AS day
  FROM b WHERE arrival_date IS NOT NULL AND lead_time >= 0
), e AS (
  SELECT hotel, CAST(day AS INTEGER) AS day, count(*) AS cancelled FROM d WHERE is_canceled = 1 GROUP BY ALL
), r AS (
  SELECT *, (SELECT count(*) FROM d WHERE d.hotel = e.hotel AND d.day >= e.day) AS at_risk FROM e
)
SELECT hotel, day, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY hotel ORDER BY day) AS share_uncancelled
FROM r
