-- Whole-number mean salary per age.
SELECT e.age, CAST(sum(salary) // NULLIF(count(salary), 0) AS INTEGER) AS average_salary FROM employees e JOIN salaries s ON e.employee_id = s.employee_id GROUP BY e.age ORDER BY e.age NULLS FIRST
