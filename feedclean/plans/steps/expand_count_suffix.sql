SELECT follower_count AS count_text, count(DISTINCT seq) AS record_total,
       replace(replace(replace(follower_count, 'k', repeat('0', 3)), 'M', repeat('0', 6)),
               'B', repeat('0', 9)) AS expanded_text,
       ${count_value follower_count} AS count_value
FROM raw_pins
WHERE follower_count IS NOT NULL
GROUP BY follower_count
