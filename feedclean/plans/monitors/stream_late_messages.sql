WITH marked AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
  FROM (SELECT msg_partition, msg_offset, ${utc msg_ts} AS msg_ts FROM pin_messages)
)
SELECT *, (epoch_us(newest_ts) - epoch_us(msg_ts)) // 1000000 AS late_seconds,
       msg_ts::DATE < newest_ts::DATE AS reopens_day
FROM marked
WHERE msg_ts < newest_ts - INTERVAL 10 MINUTE
