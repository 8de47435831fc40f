-- Every sale, by parcel.
SELECT unique_id, parcel_id, land_use, property_address, sale_date, sale_price, legal_reference, sold_as_vacant, owner_name, owner_address, acreage, tax_district, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath FROM housing ORDER BY parcel_id
