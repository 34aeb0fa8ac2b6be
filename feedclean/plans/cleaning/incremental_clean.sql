SELECT archive_day AS first_day, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, category
FROM ${usable_records}
QUALIFY row_number() OVER (
  PARTITION BY unique_id, title, description, tag_list ORDER BY archive_day, seq) = 1
