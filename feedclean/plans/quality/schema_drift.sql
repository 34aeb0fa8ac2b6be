WITH members AS (
  SELECT e.key AS member_name, ${utc received_ts} AS received_ts,
         CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
              WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS json_kind
  FROM ${json_objects pin_requests}, json_each(doc) e
)
SELECT member_name, json_kind, count(*) AS request_total, min(received_ts) AS first_ts,
       max(received_ts) AS last_ts,
       CASE WHEN member_name IN ('index', 'downloaded')
              THEN if(json_kind = 'number', 'expected', 'other_kind')
            WHEN member_name IN ('category', 'unique_id', 'title', 'description', 'follower_count',
                                 'tag_list', 'is_image_or_video', 'image_src', 'save_location')
              THEN if(json_kind = 'string', 'expected', 'other_kind')
            ELSE 'unknown_member' END AS finding
FROM members
GROUP BY member_name, json_kind
