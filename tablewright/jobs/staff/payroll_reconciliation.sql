-- Ids without exactly one row in the register and one in the pay table, by reason.
WITH c AS (
  SELECT employee_id, COALESCE(register_rows, 0) AS register_rows, COALESCE(pay_rows, 0) AS pay_rows
  FROM (SELECT employee_id, count(*) AS register_rows FROM (SELECT DISTINCT * FROM employees) GROUP BY employee_id)
  FULL JOIN (SELECT employee_id, count(*) AS pay_rows FROM (SELECT DISTINCT * FROM salaries) GROUP BY employee_id)
  USING (employee_id)
)
SELECT employee_id, 'no_pay' AS issue, register_rows, pay_rows FROM c WHERE pay_rows = 0
UNION ALL SELECT employee_id, 'not_in_register', register_rows, pay_rows FROM c WHERE register_rows = 0
UNION ALL SELECT employee_id, 'conflicting_register', register_rows, pay_rows FROM c WHERE register_rows > 1
UNION ALL SELECT employee_id, 'conflicting_pay', register_rows, pay_rows FROM c WHERE pay_rows > 1
