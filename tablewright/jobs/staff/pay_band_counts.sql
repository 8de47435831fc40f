-- Pay rows per job title and salary band of 5,000 (band start = salary rounded down).
SELECT job_title, CAST(floor(salary / 5000) * 5000 AS INTEGER) AS band_start, count(*) AS employee_count
FROM salaries
WHERE salary IS NOT NULL
GROUP BY ALL
ORDER BY job_title, band_start
