-- Bookings, cancellations and cancellation percentage per party type; unreadable counts dropped.
WITH b AS (SELECT is_canceled, CASE WHEN (CASE WHEN trim(adults) = '' THEN 0 WHEN regexp_full_match(trim(adults), '[0-9]+') THEN TRY_CAST(trim(adults) AS BIGINT) END) = 2 AND (CASE WHEN trim(children) = '' THEN 0 WHEN regexp_full_match(trim(children), '[0-9]+') THEN TRY_CAST(trim(children) AS BIGINT) END) = 0 AND (CASE WHEN trim(babies) = '' THEN 0 WHEN regexp_full_match(trim(babies), '[0-9]+') THEN TRY_CAST(trim(babies) AS BIGINT) END) = 0 THEN 'Couples' WHEN (CASE WHEN trim(children) = '' THEN 0 WHEN regexp_full_match(trim(children), '[0-9]+') THEN TRY_CAST(trim(children) AS BIGINT) END) > 0 OR (CASE WHEN trim(babies) = '' THEN 0 WHEN regexp_full_match(trim(babies), '[0-9]+') THEN TRY_CAST(trim(babies) AS BIGINT) END) > 0 THEN 'Family' ELSE 'Other' END AS booking_type FROM bookings WHERE coalesce(regexp_full_match(trim(adults), '[0-9]*'), false) AND coalesce(regexp_full_match(trim(children), '[0-9]*'), false) AND coalesce(regexp_full_match(trim(babies), '[0-9]*'), false))
SELECT booking_type, count(*) AS total_bookings,
       count(*) FILTER (WHERE is_canceled = 1) AS total_cancellations,
       CAST(count(*) FILTER (WHERE is_canceled = 1) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS cancellation_percentage
FROM b
GROUP BY booking_type
ORDER BY booking_type
