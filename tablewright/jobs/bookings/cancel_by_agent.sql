-- Cancellation figures per agent.
SELECT agent, count(*) AS total_bookings, count(*) FILTER (WHERE is_canceled = 1) AS total_cancellations,
       CAST(count(*) FILTER (WHERE is_canceled = 1) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS cancellation_rate
FROM bookings WHERE agent IS NOT NULL
GROUP BY agent
ORDER BY cancellation_rate DESC
