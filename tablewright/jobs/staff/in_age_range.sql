-- People aged 30 to 40.
SELECT employee_id, first_name, last_name, age, gender FROM employees WHERE age BETWEEN 30 AND 40
