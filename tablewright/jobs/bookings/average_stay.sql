-- Mean week and weekend nights per booking.
SELECT avg(stays_in_week_nights) AS avg_week_nights, avg(stays_in_weekend_nights) AS avg_weekend_nights
FROM bookings
