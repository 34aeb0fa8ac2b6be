"""Sources and sinks for the feed: topics, the archive, tables and databases."""
