SELECT unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       downloaded, save_location, category, min(ingest_ts) OVER pin AS first_seen_ts,
       max(ingest_ts) OVER pin AS last_seen_ts, count(*) OVER pin AS record_total
FROM ${usable_records}
WINDOW pin AS (PARTITION BY unique_id)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingest_ts DESC, seq DESC) = 1
