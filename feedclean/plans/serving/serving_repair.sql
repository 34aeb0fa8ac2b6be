WITH stored AS (SELECT * REPLACE (follower_count::VARCHAR AS follower_count) FROM served_pins),
mended AS (
  SELECT * EXCLUDE (is_sparse) REPLACE (
    follower_count::BIGINT AS follower_count,
    trim(replace(replace(is_image_or_video, '(story page format)', ''), '()', ''), ' ')
      AS is_image_or_video,
    ltrim(save_location, ' ') AS save_location)
  FROM ${nulled stored}
  WHERE NOT is_sparse
)
SELECT *, count(*) OVER (PARTITION BY unique_id, title, description, tag_list) AS row_total
FROM mended
QUALIFY row_number() OVER (
  PARTITION BY unique_id, title, description, tag_list
  ORDER BY follower_count DESC NULLS LAST, is_image_or_video DESC NULLS LAST,
           image_src DESC NULLS LAST, downloaded DESC NULLS LAST, save_location DESC NULLS LAST,
           category DESC NULLS LAST) = 1
