WITH winners AS (
  SELECT msg_ts::DATE AS archive_day, *
  FROM ${messages}
  WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY archive_day, replace(unique_id, '-', '_')
                             ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT archive_day, msg_ts, msg_partition, msg_offset, unique_id, title, description,
       follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location, category
FROM ${cleaned winners}
