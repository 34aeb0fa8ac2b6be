SELECT * EXCLUDE (seq) FROM ${stream_archive_clean}
