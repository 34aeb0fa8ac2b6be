WITH filed AS ${filed_objects}
SELECT modified_ts AS msg_ts, * EXCLUDE (object_key, modified_ts, body, archive_day, doc, failing)
FROM ${coerced filed}
WHERE len(failing) = 0
