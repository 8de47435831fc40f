-- Employee 1001 retitled Senior Salesman.
SELECT employee_id, CASE WHEN employee_id = 1001 THEN 'Senior Salesman' ELSE job_title END AS job_title, salary
FROM salaries
