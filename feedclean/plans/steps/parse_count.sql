SELECT seq, follower_count, ${count_value follower_count} AS count_value FROM raw_pins
