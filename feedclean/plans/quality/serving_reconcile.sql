WITH sides AS (
  SELECT *, true AS is_served FROM ${clean_columns served_pins}
  UNION ALL SELECT *, false FROM ${clean_batch}
)
SELECT unique_id, title, description, tag_list, count(*) FILTER (is_served) AS served_rows,
       CASE WHEN served_rows = 0 THEN 'missing'
            WHEN bool_and(is_served) THEN 'unexpected'
            WHEN count(DISTINCT [follower_count::VARCHAR, is_image_or_video, image_src,
                                 downloaded::VARCHAR, save_location, category]) > 1 THEN 'differs'
            WHEN served_rows > 1 THEN 'doubled' ELSE 'matches' END AS finding
FROM sides
GROUP BY unique_id, title, description, tag_list
