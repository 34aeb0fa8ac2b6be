SELECT * EXCLUDE (is_sparse) REPLACE (${utc ingest_ts} AS ingest_ts)
FROM ${nulled raw_pins}
WHERE NOT is_sparse
