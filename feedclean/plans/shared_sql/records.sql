-- The raw records, with their archive day.
SELECT * REPLACE (${utc ingest_ts} AS ingest_ts), ${utc ingest_ts}::DATE AS archive_day
FROM raw_pins
