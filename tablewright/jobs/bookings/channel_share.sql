-- Bookings and share of all bookings per distribution channel.
SELECT distribution_channel, count(*) AS total_bookings,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS percentage_of_bookings
FROM bookings GROUP BY distribution_channel ORDER BY percentage_of_bookings DESC
