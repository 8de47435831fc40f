-- Head count per age.
SELECT age, count(*) AS employee_count FROM employees GROUP BY age ORDER BY age NULLS FIRST
