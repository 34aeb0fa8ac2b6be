WITH compared AS (
  SELECT archive_day, unique_id,
         lag(archive_day) OVER (PARTITION BY unique_id ORDER BY archive_day) AS previous_day,
         concat_ws(',', ${if_changed category}, ${if_changed description}, ${if_changed downloaded},
                   ${if_changed follower_count}, ${if_changed image_src},
                   ${if_changed is_image_or_video}, ${if_changed save_location},
                   ${if_changed tag_list}, ${if_changed title}) AS changed
  FROM ${backfill_clean}
)
SELECT archive_day, unique_id, if(previous_day IS NULL, 'new', 'changed') AS change_kind,
       previous_day, if(previous_day IS NULL, NULL, changed) AS changed_fields
FROM compared
WHERE previous_day IS NULL OR changed <> ''
