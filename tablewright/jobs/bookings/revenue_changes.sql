-- Expected room revenue per hotel and month, and what new, cancelled and changed bookings did to it.
WITH v AS (
  SELECT DISTINCT booking_id, updated_at, upper(rtrim(hotel)) AS hotel, is_canceled,
         CASE WHEN is_canceled = 1 THEN 0 ELSE adr * (stays_in_week_nights + stays_in_weekend_nights) END AS value
  FROM bookings
), l AS (
  SELECT *, lag(hotel) OVER w AS hotel_before, lag(is_canceled) OVER w AS canceled_before, lag(value) OVER w AS value_before
  FROM v WINDOW w AS (PARTITION BY booking_id ORDER BY updated_at)
), k AS (
  SELECT *, CAST(date_trunc('month', updated_at) AS DATE) AS month,
         CASE WHEN hotel_before IS NULL THEN 'new' WHEN canceled_before = 0 AND is_canceled = 1 THEN 'cancelled' ELSE 'changed' END AS kind
  FROM l
), a AS (
  SELECT hotel, month, kind, value AS amount FROM k
  UNION ALL SELECT hotel_before, month, kind, -value_before FROM k WHERE hotel_before IS NOT NULL
), m AS (
  SELECT hotel, month, COALESCE(sum(amount) FILTER (WHERE kind = 'new'), 0) AS new_revenue,
         COALESCE(sum(amount) FILTER (WHERE kind = 'cancelled'), 0) AS cancelled_revenue,
         COALESCE(sum(amount) FILTER (WHERE kind = 'changed'), 0) AS changed_revenue, sum(amount) AS total
  FROM a GROUP BY hotel, month
), c AS (
  SELECT *, sum(total) OVER (PARTITION BY hotel ORDER BY month) AS closing_revenue FROM m
)
SELECT hotel, month, round(COALESCE(lag(closing_revenue) OVER (PARTITION BY hotel ORDER BY month), 0), 2) AS opening_revenue,
       round(new_revenue, 2) AS new_revenue, round(cancelled_revenue, 2) AS cancelled_revenue,
       round(changed_revenue, 2) AS changed_revenue, round(closing_revenue, 2) AS closing_revenue
FROM c
