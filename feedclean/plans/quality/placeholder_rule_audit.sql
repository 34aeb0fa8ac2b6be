WITH once AS (
  SELECT DISTINCT *, (${unless_listed title} IS NOT NULL)::INTEGER
                     + (${unless_listed description} IS NOT NULL)::INTEGER
                     + (${unless_listed tag_list} IS NOT NULL)::INTEGER AS filled
  FROM raw_pins
), cells AS (
  FROM once UNPIVOT (placeholder FOR field_name IN (
    category, unique_id, title, description, follower_count, tag_list, is_image_or_video,
    image_src, save_location))
), listed AS (
  SELECT field_name, placeholder, count(*) AS listed_total FROM placeholder_rules GROUP BY ALL
)
SELECT field_name, placeholder, listed_total, count(seq) AS record_total,
       count(*) FILTER (filled = 1 AND field_name IN ('title', 'description', 'tag_list'))
         AS dropped_total,
       CASE WHEN record_total > 0 THEN 'active'
            WHEN placeholder IS NOT NULL AND field_name IN (
              'category', 'unique_id', 'title', 'description', 'follower_count', 'tag_list',
              'is_image_or_video', 'image_src', 'save_location') THEN 'unused'
            ELSE 'ignored' END AS finding
FROM listed LEFT JOIN cells USING (field_name, placeholder)
GROUP BY field_name, placeholder, listed_total
