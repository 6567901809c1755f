-- Low, high, span and records per topic partition, plus topic totals.
WITH p AS (
  SELECT topic, "partition", min("offset") AS low, max("offset") + 1 AS high, count(*) AS records
  FROM log_records GROUP BY 1, 2
)
SELECT topic, "partition", low, high, high - low AS span, records FROM p
UNION ALL
SELECT topic, NULL, NULL, NULL, sum(high - low)::BIGINT, sum(records)::BIGINT FROM p GROUP BY topic
