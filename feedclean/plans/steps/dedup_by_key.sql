FROM ${null_placeholders}
QUALIFY row_number() OVER (PARTITION BY unique_id, title, description, tag_list ORDER BY seq) = 1
