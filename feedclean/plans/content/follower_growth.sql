WITH readings AS (
  SELECT DISTINCT unique_id, ingest_ts, seq, ${count_value follower_count} AS followers
  FROM ${records}
)
SELECT unique_id, count(*) AS reading_total, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
       first(followers ORDER BY ingest_ts, seq) AS first_count,
       last(followers ORDER BY ingest_ts, seq) AS last_count, max(followers) AS peak_count,
       last_count - first_count AS growth, growth / nullif(first_count, 0) AS growth_rate
FROM readings
WHERE followers IS NOT NULL
GROUP BY unique_id
HAVING first_ts <> last_ts
