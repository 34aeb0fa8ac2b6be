-- Adds doc, the record's coerced columns, and the list of the members that fail.
SELECT *, list_filter([
         if(category IS NULL, 'category', NULL), if(description IS NULL, 'description', NULL),
         if(downloaded IS NULL, 'downloaded', NULL),
         if(follower_count IS NULL, 'follower_count', NULL),
         if(image_src IS NULL, 'image_src', NULL), if(pin_index IS NULL, 'index', NULL),
         if(is_image_or_video IS NULL, 'is_image_or_video', NULL),
         if(save_location IS NULL, 'save_location', NULL), if(tag_list IS NULL, 'tag_list', NULL),
         if(title IS NULL, 'title', NULL), if(unique_id IS NULL, 'unique_id', NULL)
       ], lambda x: x IS NOT NULL) AS failing
FROM (
  SELECT *, ${coerced_text category} AS category, ${coerced_integer index} AS pin_index,
         ${coerced_text unique_id} AS unique_id, ${coerced_text title} AS title,
         ${coerced_text description} AS description,
         ${coerced_text follower_count} AS follower_count, ${coerced_text tag_list} AS tag_list,
         ${coerced_text is_image_or_video} AS is_image_or_video,
         ${coerced_text image_src} AS image_src, ${coerced_integer downloaded} AS downloaded,
         ${coerced_text save_location} AS save_location
  FROM ${json_objects $input}
)
