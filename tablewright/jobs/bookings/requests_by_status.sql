-- Special requests per reservation status.
SELECT reservation_status, CAST(sum(total_of_special_requests) AS BIGINT) AS total_special_requests
FROM bookings GROUP BY reservation_status
