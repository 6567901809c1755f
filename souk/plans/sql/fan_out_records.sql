-- Each request record once per target topic.
SELECT t.target_topic, l."partition" AS source_partition, l."offset" AS source_offset, l.key, l.value
FROM log_records l, (VALUES ('requests-audit'), ('requests-archive')) AS t(target_topic)
WHERE l.topic = 'requests'
