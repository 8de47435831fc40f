-- Mean daily rate per agent, drawn towards the overall mean by how much agents differ.
WITH r AS (
  SELECT agent, adr, avg(adr) OVER (PARTITION BY agent) AS a, avg(adr) OVER () AS m FROM bookings WHERE agent IS NOT NULL
), s AS (
  SELECT agent, count(*) AS n, avg(adr) AS a, any_value(m) AS m, sum((adr - a) ** 2) AS w FROM r GROUP BY agent
), t AS (
  SELECT sum(n) AS rows, count(*) AS agents, sum(n * n) AS squares, sum(n * (a - m) ** 2) AS b,
         COALESCE(sum(w) / NULLIF(sum(n) - count(*), 0), 0) AS within FROM s
), v AS (
  SELECT within, greatest(COALESCE((b - (agents - 1) * within) / NULLIF(rows - squares / rows, 0), 0), 0) AS between_agents FROM t
)
SELECT agent, n AS total_bookings, a AS mean_rate,
       m + (a - m) * COALESCE(n * between_agents / NULLIF(n * between_agents + within, 0), 0) AS adjusted_rate
FROM s, v ORDER BY adjusted_rate DESC, agent
