-- Street before the first comma, city after it.
SELECT unique_id, property_address, CASE WHEN strpos(property_address, ',') > 0 THEN substr(property_address, 1, strpos(property_address, ',') - 1) ELSE property_address END AS property_split_address, CASE WHEN strpos(property_address, ',') > 0 THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city
FROM housing
