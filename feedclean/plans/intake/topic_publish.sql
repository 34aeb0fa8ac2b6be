SELECT seq, ingest_ts AS msg_ts, ${record_json} AS message_json FROM ${records}
