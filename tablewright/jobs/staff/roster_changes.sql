-- Retitle 1001, remove 1009, add the restored person; both tables tagged.
WITH pay AS (
  SELECT employee_id, CASE WHEN employee_id = 1001 THEN 'Senior Salesman' ELSE job_title END AS job_title, salary
  FROM salaries
), people AS (
  SELECT * FROM employees WHERE employee_id <> 1009
  UNION ALL SELECT CAST(1009 AS BIGINT), 'Kevin', 'Malone', CAST(31 AS INTEGER), 'Male'
)
SELECT 'people' AS table_name, employee_id, first_name, last_name, age, gender,
       CAST(NULL AS VARCHAR) AS job_title, CAST(NULL AS INTEGER) AS salary FROM people
UNION ALL
SELECT 'pay', employee_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       job_title, salary FROM pay
