-- Y becomes Yes, N becomes No.
SELECT unique_id, CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes' WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant FROM housing
