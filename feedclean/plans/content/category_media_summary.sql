SELECT ['both', 'category', 'media', 'all'][GROUPING(category, is_image_or_video) + 1] AS grouped_by,
       category, is_image_or_video, count(*) AS row_total, count(DISTINCT unique_id) AS pin_total,
       count(*) FILTER (downloaded) AS downloaded_total, avg(follower_count) AS mean_followers,
       median(follower_count::DOUBLE) AS median_followers, max(follower_count) AS max_followers
FROM ${clean_batch}
GROUP BY CUBE (category, is_image_or_video)
HAVING count(*) > 0
