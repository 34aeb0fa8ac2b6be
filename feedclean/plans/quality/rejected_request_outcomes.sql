WITH rejected AS (
  SELECT request_id, p.unique_id, ${utc received_ts} AS received_ts, failed_fields
  FROM ${validate_records} JOIN ${parsed pin_requests} p USING (request_id)
  WHERE NOT accepted
)
SELECT r.*,
       CASE WHEN r.unique_id IS NULL THEN 'unknown' WHEN count(a.request_id) = 0 THEN 'lost'
            ELSE 'resent' END AS outcome,
       min(a.received_ts) AS accepted_ts
FROM rejected r LEFT JOIN ${accepted_requests} a
  ON a.unique_id = r.unique_id AND a.received_ts >= r.received_ts
GROUP BY r.request_id, r.unique_id, r.received_ts, r.failed_fields
