-- The register without employee 1009.
SELECT employee_id, first_name, last_name, age, gender FROM employees WHERE employee_id IS DISTINCT FROM 1009
