-- Bookings by repeated guests per hotel and market segment.
SELECT upper(rtrim(hotel)) AS hotel, market_segment, count(*) AS total_bookings,
       count(*) FILTER (WHERE is_repeated_guest = 1) AS repeat_bookings,
       CAST(count(*) FILTER (WHERE is_repeated_guest = 1) AS DOUBLE) / count(*) * 100 AS repeat_share,
       CAST(count(*) FILTER (WHERE is_repeated_guest = 1 AND is_canceled = 1) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE is_repeated_guest = 1), 0) * 100 AS repeat_cancellation_rate
FROM bookings
GROUP BY ALL
