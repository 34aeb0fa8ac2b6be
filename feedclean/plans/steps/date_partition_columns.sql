SELECT seq, strftime(ingest_ts, '%Y') AS year, strftime(ingest_ts, '%m') AS month,
       strftime(ingest_ts, '%d') AS day
FROM ${records}
