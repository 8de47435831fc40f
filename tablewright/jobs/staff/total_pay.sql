-- Total salary.
SELECT CAST(sum(salary) AS BIGINT) AS total_salary_expenditure FROM salaries
