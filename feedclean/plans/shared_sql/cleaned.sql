-- The records that are not sparse, with clean values.
SELECT * EXCLUDE (is_sparse) REPLACE (
  ${count_value follower_count} AS follower_count,
  trim(replace(is_image_or_video, '(story page format)', ''), ' ') AS is_image_or_video,
  downloaded <> 0 AS downloaded,
  replace(save_location, 'Local save in ', '') AS save_location)
FROM ${nulled $input}
WHERE NOT is_sparse
