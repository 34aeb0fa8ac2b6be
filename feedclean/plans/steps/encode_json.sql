SELECT seq, ${record_json} AS message_json FROM raw_pins
