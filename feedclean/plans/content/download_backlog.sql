SELECT image_src, count(DISTINCT unique_id) AS pin_total, count(DISTINCT seq) AS record_total,
       min(ingest_ts) AS first_seen_ts, max(${count_value follower_count}) AS max_followers
FROM ${records}
WHERE ${is_web_address image_src}
GROUP BY image_src
HAVING bool_and(coalesce(downloaded, 0) = 0)
