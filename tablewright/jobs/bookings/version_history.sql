-- Every booking version with the time the next one replaced it.
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id, updated_at) AS rn FROM bookings
  ) WHERE rn = 1
)
SELECT *, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY booking_id ORDER BY updated_at)
