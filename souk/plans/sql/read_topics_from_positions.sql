-- Requests partition 0 from its smallest offset + 100; other partitions from the earliest record.
WITH s AS (
  SELECT min("offset") + 100 AS start FROM log_records WHERE topic = 'requests' AND "partition" = 0
)
SELECT topic, "partition", "offset", key, value, "timestamp" FROM log_records
WHERE topic IN ('requests', 'cloud-messages')
  AND NOT (topic = 'requests' AND "partition" = 0 AND "offset" < (SELECT start FROM s))
