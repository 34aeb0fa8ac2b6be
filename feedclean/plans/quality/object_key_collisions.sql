WITH keyed AS (
  SELECT DISTINCT seq, unique_id,
         ${day_folder ingest_ts} || '/' || replace(unique_id, '-', '_') || '.json' AS object_key
  FROM ${records}
), marked AS (
  SELECT *, arg_max(unique_id, seq) OVER (PARTITION BY object_key) AS winner_id FROM keyed
)
SELECT object_key, count(DISTINCT unique_id) AS id_total, count(*) AS record_total, winner_id,
       count(*) FILTER (unique_id <> winner_id) AS lost_records
FROM marked
GROUP BY object_key, winner_id
HAVING id_total > 1
