WITH duplicates AS (
  SELECT epoch_us(ingest_ts) - epoch_us(first_value(ingest_ts) OVER content) AS delay
  FROM ${usable_records}
  WINDOW content AS (PARTITION BY unique_id, title, description, tag_list ORDER BY ingest_ts, seq)
  QUALIFY row_number() OVER content > 1
), horizons AS (
  SELECT unnest([1, 60, 600, 3600, 21600, 86400, 604800])::BIGINT AS horizon_seconds
)
SELECT horizon_seconds, count(*) FILTER (delay <= horizon_seconds * 1000000) AS caught_total,
       count(delay) - caught_total AS missed_total,
       caught_total / nullif(count(delay), 0) AS caught_share
FROM horizons LEFT JOIN duplicates ON true
GROUP BY horizon_seconds
