SELECT msg_partition, msg_offset, msg_ts, ${day_folder msg_ts} AS day_folder,
       * EXCLUDE (msg_partition, msg_offset, status, msg_ts, msg_value, body, is_object)
FROM ${messages}
WHERE unique_id IS NOT NULL
