-- Register and pay columns side by side.
SELECT e.employee_id, e.first_name, e.last_name, e.age, e.gender, s.job_title, s.salary FROM employees e JOIN salaries s ON e.employee_id = s.employee_id
