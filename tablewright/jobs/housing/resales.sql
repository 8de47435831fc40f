-- Each filled, deduplicated sale beside the previous one of its parcel.
WITH filled AS (
  SELECT h.* EXCLUDE (property_address), coalesce(h.property_address, d.donor) AS property_address
  FROM housing h LEFT JOIN (
    SELECT parcel_id AS p, min(property_address) AS donor FROM housing
    WHERE property_address IS NOT NULL GROUP BY parcel_id
  ) d ON h.parcel_id = d.p
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) AS rn
    FROM filled
  ) WHERE rn = 1
), pairs AS (
  SELECT parcel_id, unique_id, sale_date, sale_price, lag(unique_id) OVER w AS previous_unique_id,
         lag(sale_date) OVER w AS previous_sale_date, lag(sale_price) OVER w AS previous_sale_price
  FROM kept
  WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id)
)
SELECT *, CAST(sale_date - previous_sale_date AS INTEGER) AS days_held,
       CAST(sale_price - previous_sale_price AS DOUBLE) / NULLIF(previous_sale_price, 0) * 100 AS price_change_percentage
FROM pairs WHERE previous_unique_id IS NOT NULL
