-- One top earner.
SELECT e.first_name, e.last_name, s.salary FROM employees e JOIN salaries s ON e.employee_id = s.employee_id
WHERE s.salary IS NOT NULL
ORDER BY s.salary DESC, e.employee_id ASC, e.first_name ASC NULLS FIRST, e.last_name ASC NULLS FIRST
LIMIT 1
