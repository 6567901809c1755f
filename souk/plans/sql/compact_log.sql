-- Latest row per (topic, partition, key); a null latest value removes the key.
SELECT topic, "partition", "offset", key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM log_records WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
