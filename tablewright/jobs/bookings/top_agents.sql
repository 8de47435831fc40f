-- The ten agents with the highest mean daily rate, ties to the lower id.
SELECT agent FROM bookings WHERE agent IS NOT NULL
GROUP BY agent ORDER BY avg(adr) DESC, agent ASC LIMIT 10
