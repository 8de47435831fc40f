-- People older than 30, as read back from the temporary copy.
SELECT employee_id, first_name, last_name, age, gender FROM employees WHERE age > 30
