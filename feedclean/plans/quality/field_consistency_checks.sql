FROM (
  SELECT seq, unique_id, unnest([
    if(regexp_full_match(unique_id, '[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}'), NULL, 'id_form'),
    if(is_image_or_video NOT IN ('image', 'video', 'multi-video'), 'media_type', NULL),
    if(NOT ${is_web_address image_src}, 'image_address', NULL),
    if(downloaded AND image_src IS NULL, 'download_without_image', NULL),
    if(NOT ends_with(save_location, '/' || category), 'save_folder', NULL)]) AS check_name
  FROM ${survivors}
)
WHERE check_name IS NOT NULL
