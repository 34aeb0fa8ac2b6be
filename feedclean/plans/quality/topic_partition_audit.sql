WITH gaps AS (
  SELECT *, coalesce(
    msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1, 0) AS gap
  FROM pin_messages
)
SELECT msg_partition, count(*) AS message_total, count(*) / sum(count(*)) OVER () AS message_share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_total, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS largest_gap, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM gaps
GROUP BY msg_partition
