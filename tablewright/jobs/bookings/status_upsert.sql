-- Current bookings: per booking the version with the greatest updated_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings
) WHERE rn = 1
