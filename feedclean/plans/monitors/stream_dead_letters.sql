WITH topic AS ${messages}
SELECT msg_partition, msg_offset, msg_ts, if(status = 'ok', 'sparse', status) AS reason,
       hex(msg_value) AS value_hex
FROM ${nulled topic}
WHERE is_sparse
