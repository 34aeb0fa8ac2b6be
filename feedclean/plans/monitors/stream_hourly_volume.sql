SELECT date_trunc('hour', msg_ts) AS hour_start, category, count(*) AS message_total,
       count(DISTINCT unique_id) AS pin_total, count(*) FILTER (downloaded <> 0) AS downloaded_total,
       max(${count_value follower_count}) AS max_followers
FROM ${messages}
WHERE status = 'ok'
GROUP BY ALL
