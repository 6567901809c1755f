-- Current users with the count and quantity of their current orders.
WITH ur AS (
  SELECT DISTINCT ON (source.lsn) * FROM user_changes WHERE op IS NOT NULL AND source.lsn IS NOT NULL
  ORDER BY source.lsn, key_id DESC NULLS LAST, op DESC NULLS LAST, ts_ms DESC NULLS LAST, (after IS NOT NULL) DESC
), um AS (SELECT source."table" AS t, max(source.lsn) AS trunc FROM ur WHERE op = 't' GROUP BY 1),
ul AS (
  SELECT key_id, arg_max({'op': op, 'after': after}, source.lsn).op AS op, arg_max({'op': op, 'after': after}, source.lsn).after AS after
  FROM ur LEFT JOIN um ON ur.source."table" = um.t
  WHERE (um.trunc IS NULL OR ur.source.lsn > um.trunc) AND key_id IS NOT NULL AND op <> 't' GROUP BY key_id
), users AS (SELECT after.id AS id, after.name AS name, after.email AS email FROM ul WHERE op IN ('c','r','u')),
orr AS (
  SELECT DISTINCT ON (source.lsn) * FROM order_changes WHERE op IS NOT NULL AND source.lsn IS NOT NULL
  ORDER BY source.lsn, key_id DESC NULLS LAST, op DESC NULLS LAST, ts_ms DESC NULLS LAST, (after IS NOT NULL) DESC
), om AS (SELECT source."table" AS t, max(source.lsn) AS trunc FROM orr WHERE op = 't' GROUP BY 1),
ol AS (
  SELECT key_id, arg_max({'op': op, 'after': after}, source.lsn).op AS op, arg_max({'op': op, 'after': after}, source.lsn).after AS after
  FROM orr LEFT JOIN om ON orr.source."table" = om.t
  WHERE (om.trunc IS NULL OR orr.source.lsn > om.trunc) AND key_id IS NOT NULL AND op <> 't' GROUP BY key_id
), orders AS (SELECT after.user_id AS user_id, after.quantity AS quantity FROM ol WHERE op IN ('c','r','u')
), per_user AS (
  SELECT user_id, count(*) AS n, sum(quantity) AS q FROM orders GROUP BY user_id
)
SELECT u.id, u.name, u.email, coalesce(p.n, 0)::BIGINT AS orders, coalesce(p.q, 0)::BIGINT AS total_quantity
FROM users u LEFT JOIN per_user p ON p.user_id = u.id
