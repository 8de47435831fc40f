-- People older than the whole-number mean age.
SELECT employee_id, first_name, last_name, age, gender FROM employees
WHERE age > (SELECT CAST(trunc(sum(age) / count(age)) AS BIGINT) FROM employees)
