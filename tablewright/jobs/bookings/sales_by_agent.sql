-- Mean daily rate per agent.
SELECT agent, avg(adr) AS average_sales FROM bookings WHERE agent IS NOT NULL
GROUP BY agent ORDER BY average_sales DESC
