SELECT * EXCLUDE (modified_ts, body) FROM ${parsed archive_objects}
