-- The records behind the clean table's rows.
FROM ${usable_records}
QUALIFY row_number() OVER (PARTITION BY unique_id, title, description, tag_list ORDER BY seq) = 1
