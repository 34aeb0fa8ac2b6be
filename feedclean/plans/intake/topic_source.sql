SELECT msg_partition, msg_offset, ${utc msg_ts} AS msg_ts, hex(msg_value) AS value_hex
FROM pin_messages
