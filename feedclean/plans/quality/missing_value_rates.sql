WITH once AS (SELECT DISTINCT * FROM ${records})
SELECT archive_day, category, field_name, count(*) AS record_total,
       count(*) FILTER (field_value IS NULL) AS null_total,
       count(*) FILTER (field_value = placeholder) AS placeholder_total,
       count(*) FILTER (regexp_full_match(field_value, ' *')) AS blank_total,
       (null_total + placeholder_total) / record_total AS missing_rate
FROM ${placeholder_cells once}
GROUP BY archive_day, category, field_name
