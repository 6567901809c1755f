-- Allowed topics (not internal) under the 'primary.' prefix.
SELECT 'primary.' || topic AS topic, "partition", "offset", key, value, "timestamp"
FROM log_records WHERE NOT regexp_full_match(topic, '(__.*|connect-.*)')
