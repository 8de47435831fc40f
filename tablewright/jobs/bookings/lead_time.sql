-- Mean lead time per cancellation flag.
SELECT is_canceled, avg(lead_time) AS average_lead_time FROM bookings GROUP BY is_canceled
