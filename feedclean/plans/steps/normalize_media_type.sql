SELECT seq, trim(replace(is_image_or_video, '(story page format)', ''), ' ') AS is_image_or_video
FROM raw_pins
