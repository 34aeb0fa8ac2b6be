-- Adds the record's columns, read leniently from each body.
SELECT * EXCLUDE (doc), doc IS NOT NULL AS is_object,
       doc ->> 'category' AS category, ${plain_integer index} AS pin_index,
       doc ->> 'unique_id' AS unique_id, doc ->> 'title' AS title,
       doc ->> 'description' AS description, doc ->> 'follower_count' AS follower_count,
       doc ->> 'tag_list' AS tag_list, doc ->> 'is_image_or_video' AS is_image_or_video,
       doc ->> 'image_src' AS image_src, ${plain_integer downloaded} AS downloaded,
       doc ->> 'save_location' AS save_location
FROM ${json_objects $input}
