-- Whole-number mean salary per title.
SELECT job_title, CAST(sum(salary) // NULLIF(count(salary), 0) AS INTEGER) AS average_salary FROM salaries GROUP BY job_title
