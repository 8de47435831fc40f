-- People older than 30.
SELECT employee_id, first_name, last_name, age, gender FROM employees WHERE age > 30
