-- Sales keyed in more than once.
SELECT parcel_id, property_address, sale_price, sale_date, legal_reference, count(*) AS copies, min(unique_id) AS kept_unique_id
FROM housing GROUP BY parcel_id, property_address, sale_price, sale_date, legal_reference HAVING count(*) > 1
