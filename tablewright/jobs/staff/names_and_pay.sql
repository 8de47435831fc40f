-- Names beside salaries.
SELECT e.first_name AS first, e.last_name AS last, s.salary FROM employees e JOIN salaries s ON e.employee_id = s.employee_id
