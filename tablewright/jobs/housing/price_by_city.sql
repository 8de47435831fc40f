-- Per city and sale year over filled, deduplicated sales: count, mean, lowest and highest price.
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
)
SELECT trim(CASE WHEN strpos(property_address, ',') > 0 THEN substr(property_address, strpos(property_address, ',') + 1) END) AS city,
       CAST(year(sale_date) AS INTEGER) AS year, count(*) AS sales, avg(sale_price) AS average_price,
       min(sale_price) AS min_price, max(sale_price) AS max_price
FROM kept
GROUP BY ALL
ORDER BY city, year
