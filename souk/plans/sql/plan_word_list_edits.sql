-- Status of each counted product-list edit, given the state its predecessors left.
WITH e AS (
  SELECT seq, action,
         lower(regexp_replace(word, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS word
  FROM word_updates WHERE list_name = 'products' AND action IN ('ADD', 'REMOVE')
), s AS (
  SELECT *, coalesce(lag(action = 'ADD') OVER (PARTITION BY word ORDER BY seq), false) AS was_active FROM e
)
SELECT seq, action, word,
       (CASE WHEN word = '' THEN 400 WHEN action = 'ADD' AND was_active THEN 409
             WHEN action = 'REMOVE' AND NOT was_active THEN 404 ELSE 200 END)::INTEGER AS status,
       (word <> '' AND ((action = 'ADD') <> was_active)) AS applied
FROM s
