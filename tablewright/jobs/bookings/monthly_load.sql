-- What each monthly load of the feed reads, rejects, inserts and updates.
WITH batches AS (
  SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month, booking_id, updated_at, CASE
    WHEN TRY_CAST(CASE WHEN regexp_full_match(trim(arrival_date_year), '[0-9]{1,4}') AND TRY_CAST(trim(arrival_date_year) AS INTEGER) BETWEEN 1 AND 9999 AND list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))) IS NOT NULL THEN printf('%04d-%02d-%02d', TRY_CAST(trim(arrival_date_year) AS INTEGER), list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(trim(arrival_date_month))), arrival_date_day_of_month) END AS DATE) IS NULL THEN 'bad_arrival_date'
    WHEN NOT (coalesce(regexp_full_match(trim(adults), '[0-9]*'), false) AND coalesce(regexp_full_match(trim(children), '[0-9]*'), false) AND coalesce(regexp_full_match(trim(babies), '[0-9]*'), false)) THEN 'bad_guest_counts'
    WHEN adr < 0 THEN 'negative_rate'
    WHEN reservation_status_date IS NULL
      OR NOT coalesce(regexp_full_match(reservation_status_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND TRY_CAST(reservation_status_date AS DATE) IS NOT NULL, false) THEN 'bad_status_date'
  END AS reason
  FROM bookings WHERE updated_at IS NOT NULL
), newest AS (
  SELECT booking_id, month, row_number() OVER (PARTITION BY booking_id ORDER BY month) AS place
  FROM (SELECT DISTINCT booking_id, month FROM batches WHERE reason IS NULL)
), changes AS (
  SELECT month, count(*) FILTER (place = 1) AS inserted, count(*) FILTER (place > 1) AS updated FROM newest GROUP BY month
), months AS (
  SELECT month, count(*) AS rows_read, count(reason) AS rejected_rows,
         count(*) - count(reason) - count(DISTINCT (booking_id, updated_at)) FILTER (reason IS NULL) AS repeated_rows
  FROM batches GROUP BY month
)
SELECT month, rows_read, rejected_rows, repeated_rows, coalesce(inserted, 0) AS inserted_bookings,
       coalesce(updated, 0) AS updated_bookings,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY month) AS BIGINT) AS table_rows
FROM months LEFT JOIN changes USING (month)
