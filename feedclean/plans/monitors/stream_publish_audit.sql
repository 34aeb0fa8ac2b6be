SELECT request_id, r.unique_id, received_ts, count(msg_ts) > 0 AS published,
       min(msg_ts) AS first_msg_ts
FROM ${accepted_requests} r LEFT JOIN ${messages} m
  ON m.unique_id = r.unique_id
 AND msg_ts BETWEEN received_ts - INTERVAL 1 SECOND AND received_ts + INTERVAL 60 SECOND
GROUP BY ALL
