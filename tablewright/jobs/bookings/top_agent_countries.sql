-- Bookings per country of the ten agents with the highest mean daily rate.
WITH top AS (
  SELECT agent FROM bookings WHERE agent IS NOT NULL
  GROUP BY agent ORDER BY avg(adr) DESC, agent ASC LIMIT 10
)
SELECT agent, country, count(*) AS number_of_bookings
FROM bookings
WHERE agent IN (SELECT agent FROM top) AND country IS NOT NULL
GROUP BY agent, country
ORDER BY agent, number_of_bookings DESC
