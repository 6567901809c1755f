-- Hourly increase per counter series; a drop counts the new value (reset).
WITH raw AS MATERIALIZED (
  SELECT instance, bean, ts, value FROM metric_samples WHERE bean LIKE '%><>Count'
), s AS (
  SELECT DISTINCT ON (instance, bean, ts) instance, bean, ts, value FROM raw
  WHERE value IS NOT NULL AND lower(value::VARCHAR) NOT IN ('nan', '-nan')
), p AS (
  SELECT instance, bean, ts, value, lag(value) OVER (PARTITION BY instance, bean ORDER BY ts) AS prev FROM s
)
SELECT instance, bean, date_trunc('hour', ts) AS hour,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase, count(*) AS pairs
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2, 3
