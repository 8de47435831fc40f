-- Ids on more than one row.
SELECT employee_id, count(*) AS id_count FROM employees GROUP BY employee_id HAVING count(*) > 1
