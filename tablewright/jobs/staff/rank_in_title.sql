-- Salary rank within job title, highest first.
SELECT e.first_name, e.last_name, s.job_title, s.salary,
       CAST(rank() OVER (PARTITION BY s.job_title ORDER BY s.salary DESC NULLS LAST) AS INTEGER) AS salary_rank
FROM employees e JOIN salaries s ON e.employee_id = s.employee_id
