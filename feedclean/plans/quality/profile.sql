WITH cells AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM ${clean_columns $input})
  UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(*)))
), names AS (
  SELECT unnest(['unique_id', 'title', 'description', 'follower_count', 'tag_list',
                 'is_image_or_video', 'image_src', 'downloaded', 'save_location', 'category']) AS name
), measured AS (
  SELECT *, if(name = 'downloaded' OR (name = 'follower_count' AND '$input' = 'clean'),
               NULL, length(field_value))::INTEGER AS size
  FROM names LEFT JOIN cells ON field_name = name
)
SELECT '$input' AS stage, name AS field_name, count(measured.field_name) AS row_total,
       row_total - count(field_value) AS null_total, count(DISTINCT field_value) AS distinct_total,
       min(size) AS min_length, max(size) AS max_length, avg(size) AS mean_length
FROM measured
GROUP BY name
