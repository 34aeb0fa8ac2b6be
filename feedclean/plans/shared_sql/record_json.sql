json_object(
  'category', category, 'index', pin_index, 'unique_id', unique_id, 'title', title,
  'description', description, 'follower_count', follower_count, 'tag_list', tag_list,
  'is_image_or_video', is_image_or_video, 'image_src', image_src, 'downloaded', downloaded,
  'save_location', save_location)::VARCHAR
