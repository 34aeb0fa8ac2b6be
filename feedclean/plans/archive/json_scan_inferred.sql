SELECT category, description, downloaded::BIGINT AS downloaded, follower_count, image_src,
       pin_index::BIGINT AS index, strftime(ingest_ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingest_ts,
       is_image_or_video, save_location, seq, tag_list, title, unique_id,
       year(archive_day)::INTEGER AS year, month(archive_day)::INTEGER AS month,
       day(archive_day)::INTEGER AS day
FROM ${records}
