SELECT ${record_json} AS message_json, * EXCLUDE (request_id, received_ts) FROM ${accepted_requests}
