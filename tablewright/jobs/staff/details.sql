-- Register and pay rows of employee 1001, tagged.
SELECT 'people' AS result_set, employee_id, first_name, last_name, age, gender,
       CAST(NULL AS VARCHAR) AS job_title, CAST(NULL AS INTEGER) AS salary FROM (SELECT * FROM employees WHERE employee_id = 1001)
UNION ALL
SELECT 'pay', employee_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       job_title, salary FROM (SELECT * FROM salaries WHERE employee_id = 1001)
