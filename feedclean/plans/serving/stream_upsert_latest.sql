WITH topic AS ${messages}
SELECT unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       downloaded, save_location, category, msg_ts, msg_partition, msg_offset
FROM ${cleaned topic}
WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY unique_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
