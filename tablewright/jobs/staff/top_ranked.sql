-- Joined rows with a company-wide salary rank of 5 or better.
SELECT first_name, last_name, salary, job_title, salary_rank FROM (
  SELECT e.first_name, e.last_name, s.salary, s.job_title,
         CAST(rank() OVER (ORDER BY s.salary DESC NULLS LAST) AS INTEGER) AS salary_rank
  FROM employees e JOIN salaries s ON e.employee_id = s.employee_id
) WHERE salary_rank <= 5
