WITH delays AS (
  SELECT max(epoch_us(msg_ts)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
         - epoch_us(msg_ts) AS delay
  FROM pin_messages
), allowances AS (
  SELECT unnest([0, 60, 600, 3600, 21600, 86400, 259200, 604800])::BIGINT AS allowance_seconds
)
SELECT allowance_seconds, count(*) FILTER (delay <= allowance_seconds * 1000000) AS caught_total,
       count(delay) - caught_total AS missed_total,
       caught_total / nullif(count(delay), 0) AS caught_share
FROM allowances LEFT JOIN delays ON true
GROUP BY allowance_seconds
