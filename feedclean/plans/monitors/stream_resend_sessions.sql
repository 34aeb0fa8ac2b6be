WITH marked AS (
  SELECT unique_id, msg_ts, octet_length(msg_value) AS bytes,
         msg_ts > lag(msg_ts) OVER (PARTITION BY unique_id ORDER BY msg_ts)
                  + INTERVAL 30 MINUTE AS follows_gap
  FROM ${messages}
  WHERE unique_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY unique_id ORDER BY msg_ts) AS session_no
  FROM marked
)
SELECT unique_id, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS message_total,
       sum(bytes)::BIGINT AS value_bytes
FROM numbered
GROUP BY unique_id, session_no
HAVING count(*) > 1
