-- Pay rows titled exactly Salesman.
SELECT employee_id, job_title, salary FROM salaries WHERE job_title = 'Salesman'
