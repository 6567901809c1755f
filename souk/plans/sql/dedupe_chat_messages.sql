-- First delivery (smallest seq) of each chat message id.
SELECT seq, message_id, sender, receiver, content, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM chat_messages
) WHERE rn = 1
