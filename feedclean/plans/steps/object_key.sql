SELECT seq, ${day_folder ingest_ts} || '/' || replace(unique_id, '-', '_') || '.json' AS object_key
FROM ${records}
