-- Both tables, tagged.
SELECT 'people' AS table_name, employee_id, first_name, last_name, age, gender,
       CAST(NULL AS VARCHAR) AS job_title, CAST(NULL AS INTEGER) AS salary FROM employees
UNION ALL
SELECT 'pay', employee_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       job_title, salary FROM salaries
