-- Highest daily rate per country.
SELECT country, max(adr) AS highest_adr FROM bookings GROUP BY country ORDER BY highest_adr DESC
