-- People with a missing first or last name.
SELECT employee_id, first_name, last_name, age, gender FROM employees WHERE first_name IS NULL OR last_name IS NULL
