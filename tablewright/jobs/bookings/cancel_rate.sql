-- Percentage of bookings cancelled.
SELECT CAST(count(*) FILTER (WHERE is_canceled = 1) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS cancellation_rate FROM bookings
