-- The register with the restored person appended.
SELECT employee_id, first_name, last_name, age, gender FROM employees
UNION ALL SELECT CAST(1009 AS BIGINT), 'Kevin', 'Malone', CAST(31 AS INTEGER), 'Male'
