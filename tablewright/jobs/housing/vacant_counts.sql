-- Sales per stored flag value; the NULL group counts 0.
SELECT sold_as_vacant, count(sold_as_vacant) AS vacant_count FROM housing GROUP BY sold_as_vacant
ORDER BY vacant_count
