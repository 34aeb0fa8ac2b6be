WITH last_writes AS ${latest_per_day}
SELECT archive_day, seq, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, category
FROM ${cleaned last_writes}
