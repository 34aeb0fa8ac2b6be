-- The topic's messages, with their status and their record's columns.
WITH decoded AS (
  SELECT msg_partition, msg_offset, ${utc msg_ts} AS msg_ts, msg_value,
         try(decode(msg_value)) AS body
  FROM pin_messages
)
SELECT *, CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
               WHEN body IS NULL THEN 'bad_utf8'
               WHEN is_object THEN 'ok' ELSE 'not_object' END AS status
FROM ${parsed decoded}
