WITH RECURSIVE uses AS (
  SELECT DISTINCT unique_id, image_src FROM raw_pins WHERE ${is_web_address image_src}
), links AS (
  SELECT DISTINCT a.unique_id AS one, b.unique_id AS other FROM uses a JOIN uses b USING (image_src)
), reach AS (
  SELECT unique_id, unique_id AS reached FROM raw_pins
  UNION
  SELECT unique_id, other FROM reach JOIN links ON one = reached
)
SELECT unique_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY unique_id
