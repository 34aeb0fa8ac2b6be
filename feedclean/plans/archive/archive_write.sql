SELECT archive_day, * EXCLUDE (archive_day) FROM ${records}
