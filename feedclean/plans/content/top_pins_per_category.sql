SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY follower_count DESC, unique_id)::INTEGER AS rank_no,
       unique_id, title, follower_count
FROM ${pin_latest_state}
WHERE follower_count IS NOT NULL
QUALIFY rank_no <= 10
