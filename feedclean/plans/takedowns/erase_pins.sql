WITH asked AS (
  SELECT DISTINCT unique_id FROM takedown_requests
), objects AS (
  FROM ${parsed archive_objects} ANTI JOIN asked USING (unique_id)
), named AS (
  SELECT object_key
  FROM objects JOIN asked
    ON ends_with(object_key, '/' || replace(asked.unique_id, '-', '_') || '.json')
  WHERE objects.unique_id IS NULL
), pins AS (
  SELECT 'archive' AS store, archive_day, seq, unique_id, title, description, tag_list
  FROM ${records}
  UNION ALL
  SELECT 'daily', archive_day, NULL, unique_id, title, description, tag_list FROM ${backfill_clean}
  UNION ALL
  SELECT 'serving', NULL, NULL, unique_id, title, description, tag_list FROM served_pins
)
SELECT * FROM pins ANTI JOIN asked USING (unique_id)
UNION ALL BY NAME
SELECT 'objects' AS store, object_key, body FROM objects ANTI JOIN named USING (object_key)
