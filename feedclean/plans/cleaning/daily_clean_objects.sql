WITH in_folder AS (
  FROM archive_objects
  WHERE regexp_full_match(object_key, 'raw_data/year=2024/month=01/day=05/[^/]*\.json')
), day_records AS ${parsed in_folder}, pins AS (
  FROM ${cleaned day_records}
  QUALIFY row_number() OVER (
    PARTITION BY unique_id, title, description, tag_list ORDER BY object_key) = 1
)
FROM ${clean_columns pins}
