SELECT * EXCLUDE (status) FROM ${parse_messages}
