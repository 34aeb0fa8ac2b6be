WITH held AS (
  SELECT unique_id, title, description, tag_list, true AS was_served FROM served_pins
  UNION ALL
  SELECT unique_id, title, description, tag_list, false FROM ${stream_foreach_batch}
)
SELECT unique_id, title, description, tag_list,
       greatest(count(*) FILTER (was_served), 1) AS served_rows
FROM held ANTI JOIN takedown_requests USING (unique_id)
GROUP BY ALL
