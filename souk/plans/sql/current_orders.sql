-- Current orders: per key the latest change after the last truncate, in lsn order.
WITH r AS (
  SELECT DISTINCT ON (source.lsn) * FROM order_changes WHERE op IS NOT NULL AND source.lsn IS NOT NULL
  ORDER BY source.lsn, key_id DESC NULLS LAST, op DESC NULLS LAST, ts_ms DESC NULLS LAST, (after IS NOT NULL) DESC
), marks AS (
  SELECT source."table" AS t, max(source.lsn) AS trunc FROM r WHERE op = 't' GROUP BY 1
), live AS (
  SELECT r.* FROM r LEFT JOIN marks m ON r.source."table" = m.t
  WHERE (m.trunc IS NULL OR r.source.lsn > m.trunc) AND r.key_id IS NOT NULL AND r.op <> 't'
), latest AS (
  SELECT key_id, l.op AS op, l.after AS after FROM (
    SELECT key_id, arg_max({'op': op, 'after': after}, source.lsn) AS l FROM live GROUP BY key_id)
)
SELECT after.id AS id, after.user_id AS user_id, after.product_name AS product_name,
       after.quantity AS quantity, after.order_date AS order_date
FROM latest WHERE op IN ('c', 'r', 'u')
