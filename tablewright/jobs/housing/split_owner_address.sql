-- Owner address parts 3, 2 and 1 from the right after commas become dots; NULL past four parts.
WITH p AS (
  SELECT unique_id, owner_address, string_split(replace(owner_address, ',', '.'), '.') AS parts FROM housing
)
SELECT unique_id, owner_address, CASE WHEN len(parts) <= 4 AND len(parts) >= 3 THEN nullif(parts[len(parts) - 2], '') END AS owner_split_address, CASE WHEN len(parts) <= 4 AND len(parts) >= 2 THEN nullif(parts[len(parts) - 1], '') END AS owner_split_city,
       CASE WHEN len(parts) <= 4 AND len(parts) >= 1 THEN nullif(parts[len(parts) - 0], '') END AS owner_split_state
FROM p
