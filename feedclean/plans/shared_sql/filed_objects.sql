-- The archived objects whose key has the usual layout, with the day that it names.
FROM (
  SELECT object_key, ${utc modified_ts} AS modified_ts, body,
         try_strptime(object_key[:34], 'raw_data/year=%Y/month=%m/day=%d')::DATE AS archive_day
  FROM archive_objects
  WHERE regexp_full_match(object_key, 'raw_data/year=\d{4}/month=\d\d/day=\d\d/[^/]*\.json')
)
WHERE archive_day IS NOT NULL
