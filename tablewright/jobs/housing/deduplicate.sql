-- Lowest id per group of sales equal in the sale key.
SELECT unique_id, parcel_id, land_use, property_address, sale_date, sale_price, legal_reference, sold_as_vacant, owner_name, owner_address, acreage, tax_district, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) AS rn FROM housing
) WHERE rn = 1
