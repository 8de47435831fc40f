-- Pay gap between men and women per job title, over all and among those of the same age.
WITH p AS (
  SELECT DISTINCT * FROM employees
), one AS (
  SELECT employee_id, any_value(age) AS age, any_value(lower(trim(gender))) AS gender FROM p GROUP BY employee_id HAVING count(*) = 1
), s AS (
  SELECT employee_id, any_value(upper(trim(job_title))) AS job_title, any_value(salary) AS salary
  FROM (SELECT DISTINCT * FROM salaries) GROUP BY employee_id HAVING count(*) = 1
), e AS (
  SELECT job_title, age, salary, gender IN ('male', 'm') AS man FROM one JOIN s USING (employee_id)
  WHERE gender IN ('male', 'm', 'female', 'f') AND age IS NOT NULL AND job_title IS NOT NULL AND salary IS NOT NULL
), w AS (
  SELECT *, (SELECT avg(salary) FROM e m WHERE m.man AND m.job_title = e.job_title AND m.age = e.age) AS expected FROM e
)
SELECT job_title, count(*) FILTER (WHERE man) AS men, count(*) FILTER (WHERE NOT man) AS women,
       round((avg(salary) FILTER (WHERE man) - avg(salary) FILTER (WHERE NOT man)) / NULLIF(avg(salary) FILTER (WHERE man), 0) * 100, 9) AS pay_gap,
       count(*) FILTER (WHERE NOT man AND expected IS NOT NULL) AS matched_women,
       round((sum(expected) FILTER (WHERE NOT man) - sum(salary) FILTER (WHERE NOT man AND expected IS NOT NULL))
             / NULLIF(sum(expected) FILTER (WHERE NOT man), 0) * 100, 9) AS matched_pay_gap
FROM w GROUP BY job_title
