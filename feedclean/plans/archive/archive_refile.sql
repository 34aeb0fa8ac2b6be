WITH targets AS (
  SELECT object_key, ${day_folder modified_ts} || object_key[35:] AS new_key FROM ${filed_objects}
)
SELECT object_key, new_key,
       CASE WHEN new_key IS NULL THEN 'ignored'
            WHEN row_number() OVER (PARTITION BY new_key
                                    ORDER BY modified_ts DESC, object_key DESC) > 1 THEN 'superseded'
            WHEN new_key = object_key THEN 'stays' ELSE 'moved' END AS refile_action
FROM archive_objects LEFT JOIN targets USING (object_key)
