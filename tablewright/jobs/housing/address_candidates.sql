-- Each sale without an address beside every other sale of its parcel.
SELECT a.parcel_id, a.unique_id, b.unique_id AS donor_unique_id, b.property_address AS donor_address,
       b.property_address AS proposed_address
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
