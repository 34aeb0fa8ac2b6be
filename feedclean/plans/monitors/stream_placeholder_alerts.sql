WITH windowed AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, msg_ts)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM ${messages}
  WHERE status = 'ok'
)
SELECT window_start, field_name, count(*) AS message_total,
       count(*) FILTER (field_value = placeholder) AS placeholder_total,
       message_total >= 5 AND placeholder_total * 2 > message_total AS alert
FROM ${placeholder_cells windowed}
GROUP BY window_start, field_name
