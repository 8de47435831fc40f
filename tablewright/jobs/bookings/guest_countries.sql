-- Uncancelled bookings per country.
SELECT country, count(*) AS number_of_guests
FROM bookings WHERE is_canceled = 0
GROUP BY country
ORDER BY number_of_guests DESC
