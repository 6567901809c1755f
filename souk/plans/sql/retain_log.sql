-- Records within 7 days of 2026-04-01 and within 1,000,000 bytes per partition, newest first.
SELECT topic, "partition", "offset", key, value, "timestamp" FROM (
  SELECT *, sum(coalesce(octet_length(value), 0)) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset" DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM log_records
) WHERE "timestamp" >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 7 DAY AND running <= 1000000
