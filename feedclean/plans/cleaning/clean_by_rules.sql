WITH ruled AS (
  SELECT seq, downloaded, ${unless_listed category} AS category,
         ${unless_listed unique_id} AS unique_id, ${unless_listed title} AS title,
         ${unless_listed description} AS description,
         ${unless_listed follower_count} AS follower_count, ${unless_listed tag_list} AS tag_list,
         ${unless_listed is_image_or_video} AS is_image_or_video,
         ${unless_listed image_src} AS image_src, ${unless_listed save_location} AS save_location
  FROM raw_pins
)
SELECT unique_id, title, description, ${count_value follower_count} AS follower_count, tag_list,
       trim(replace(is_image_or_video, '(story page format)', ''), ' ') AS is_image_or_video,
       image_src, downloaded <> 0 AS downloaded,
       replace(save_location, 'Local save in ', '') AS save_location, category
FROM ruled
WHERE (title IS NULL)::INTEGER + (description IS NULL)::INTEGER + (tag_list IS NULL)::INTEGER < 2
QUALIFY row_number() OVER (PARTITION BY unique_id, title, description, tag_list ORDER BY seq) = 1
