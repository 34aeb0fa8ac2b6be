WITH marked AS (
  SELECT *, request_id = max(request_id) OVER (
              PARTITION BY received_ts::DATE, replace(unique_id, '-', '_')) AS is_last
  FROM ${accepted_requests}
)
SELECT unique_id, title, description, tag_list, 1::BIGINT AS served_rows,
       count(*) FILTER (is_last) AS batch_days,
       min(received_ts::DATE) FILTER (is_last) AS first_batch_day
FROM ${cleaned marked}
GROUP BY unique_id, title, description, tag_list
