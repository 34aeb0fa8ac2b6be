WITH writes AS (
  SELECT object_key, ${utc modified_ts} AS modified_ts, body, false AS is_message
  FROM archive_objects
  UNION ALL BY NAME
  SELECT ${day_folder msg_ts} || '/' || replace(unique_id, '-', '_') || '.json' AS object_key,
         msg_ts AS modified_ts, body, true AS is_message, msg_partition, msg_offset
  FROM ${messages}
  WHERE unique_id IS NOT NULL
)
SELECT object_key, modified_ts, body,
       CASE WHEN bool_and(is_message) OVER (PARTITION BY object_key) THEN 'inserted'
            WHEN is_message THEN 'replaced' ELSE 'kept' END AS merge_action
FROM writes
QUALIFY row_number() OVER (
  PARTITION BY object_key
  ORDER BY modified_ts DESC, is_message DESC, msg_partition DESC, msg_offset DESC) = 1
