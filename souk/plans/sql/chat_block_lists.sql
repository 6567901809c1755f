-- Block lists: per directed pair the last counted action decides.
WITH pairs AS (
  SELECT user_id, blocked_user_id, arg_max(action, seq) AS last
  FROM block_events WHERE action IN ('block', 'unblock') GROUP BY 1, 2
)
SELECT user_id, list_sort(list(blocked_user_id)) AS blocked, count(*)::INTEGER AS blocked_count
FROM pairs WHERE last = 'block' GROUP BY user_id
