SELECT msg_partition, msg_offset, status,
       * EXCLUDE (msg_partition, msg_offset, status, msg_ts, msg_value, body, is_object)
FROM ${messages}
