-- Mean daily rate per reserved room type.
SELECT reserved_room_type, avg(adr) AS average_adr FROM bookings GROUP BY reserved_room_type
