-- The five nearest earlier sales of each sale, compared one by one.
WITH filled AS (
  SELECT h.* EXCLUDE (property_address), coalesce(h.property_address, d.donor) AS property_address
  FROM housing h LEFT JOIN (
    SELECT parcel_id AS p, min(property_address) AS donor FROM housing
    WHERE property_address IS NOT NULL GROUP BY parcel_id
  ) d ON h.parcel_id = d.p
), kept AS (
  SELECT row_number() OVER () AS sale, * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) AS rn
    FROM filled
  ) WHERE rn = 1 AND total_value IS NOT NULL AND year_built IS NOT NULL AND sale_date IS NOT NULL AND sale_price IS NOT NULL
), ranked AS (
  SELECT a.sale, a.unique_id, a.sale_price, b.unique_id AS other, b.sale_price AS price, row_number() OVER (
    PARTITION BY a.sale
    ORDER BY abs(a.total_value - b.total_value) + 1000 * abs(a.year_built - b.year_built), b.sale_date DESC, b.unique_id, b.sale_price) AS place
  FROM kept a JOIN kept b ON a.land_use = b.land_use AND b.sale_date < a.sale_date
), found AS (
  SELECT unique_id, sale_price, list(other ORDER BY place) AS comparable_ids, CAST(median(price) AS BIGINT) AS estimated_price
  FROM ranked WHERE place <= 5 GROUP BY sale, unique_id, sale_price HAVING count(*) = 5
)
SELECT *, CAST(sale_price - estimated_price AS DOUBLE) / NULLIF(estimated_price, 0) * 100 AS price_difference_percentage FROM found
