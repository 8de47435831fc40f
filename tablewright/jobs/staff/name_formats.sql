-- Full name and capitalised first name.
SELECT employee_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
       upper(first_name) AS first_name_upper
FROM employees
