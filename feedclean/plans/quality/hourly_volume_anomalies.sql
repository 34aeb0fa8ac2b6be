WITH timed AS (SELECT seq, date_trunc('hour', ingest_ts) AS hour_start FROM ${records}), hours AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM timed
), volumes AS (
  SELECT hour_start, count(DISTINCT seq) AS record_total
  FROM hours LEFT JOIN timed USING (hour_start)
  GROUP BY ALL
), compared AS (
  SELECT *, if(count(*) OVER week = 7, median(record_total) OVER week, NULL)::BIGINT AS baseline
  FROM volumes
  WINDOW week AS (PARTITION BY hour(hour_start) ORDER BY hour_start
                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN record_total < baseline / 2 THEN 'drop'
               WHEN record_total > baseline * 2 THEN 'spike' ELSE 'normal' END AS finding
FROM compared
