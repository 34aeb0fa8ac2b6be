WITH carried AS (
  SELECT msg_ts::DATE AS archive_day, unique_id, count(*) AS message_total,
         min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
  FROM ${messages}
  WHERE unique_id IS NOT NULL
  GROUP BY ALL
)
SELECT archive_day, unique_id, message_total, count(DISTINCT seq) AS archived_total,
       if(archived_total = 0, 'absent', 'short') AS finding, first_msg_ts, last_msg_ts
FROM carried LEFT JOIN ${records} USING (archive_day, unique_id)
GROUP BY archive_day, unique_id, message_total, first_msg_ts, last_msg_ts
HAVING message_total > archived_total
