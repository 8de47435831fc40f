-- Missing addresses filled with the least address of the parcel.
SELECT unique_id, parcel_id, land_use, coalesce(h.property_address, d.donor) AS property_address, sale_date, sale_price, legal_reference, sold_as_vacant, owner_name, owner_address, acreage, tax_district, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath FROM housing h LEFT JOIN (SELECT parcel_id AS p, min(property_address) AS donor FROM housing WHERE property_address IS NOT NULL GROUP BY parcel_id) d ON h.parcel_id = d.p
