-- Expected final case counts of the 60 days up to 2022-12-31, from how earlier counts were completed.
WITH r AS (
  SELECT location, date, new_cases, loaded_at, greatest(CAST(loaded_at AS DATE) - date, 0) AS delay
  FROM epi_deaths WHERE continent IS NOT NULL
), k AS (
  SELECT unnest(range(0, 61)) AS k UNION ALL SELECT 1000000
), c AS (
  SELECT location, date, k, first(new_cases ORDER BY loaded_at DESC, new_cases DESC NULLS LAST) AS cases
  FROM r JOIN k ON delay <= k GROUP BY ALL
), known AS (
  SELECT d.date, k.k, CAST(DATE '2022-12-31' - d.date AS INTEGER) AS elapsed, COALESCE(sum(cases), 0) AS known
  FROM (SELECT DISTINCT date FROM r) d CROSS JOIN k LEFT JOIN c ON c.date = d.date AND c.k = k.k
  GROUP BY ALL
), f AS (
  SELECT a.k, sum(b.known) / NULLIF(sum(a.known), 0) AS factor
  FROM known a JOIN known b ON a.date = b.date AND b.k = a.k + 1
  WHERE a.elapsed >= b.k GROUP BY a.k
)
SELECT date, elapsed AS days_elapsed, known AS known_cases,
       known * (SELECT CASE WHEN count(factor) = 60 - elapsed THEN product(factor) END FROM f WHERE f.k >= elapsed) AS expected_cases,
       (SELECT l.known FROM known l WHERE l.date = known.date AND l.k = 1000000) AS latest_cases
FROM known WHERE k = elapsed AND elapsed BETWEEN 0 AND 59
