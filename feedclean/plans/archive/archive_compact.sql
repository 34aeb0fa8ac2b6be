WITH filed AS ${filed_objects}
SELECT object_key, archive_day, modified_ts, body FROM ${json_objects filed} WHERE doc IS NOT NULL
