SELECT row_number() OVER (ORDER BY unique_id NULLS FIRST, title NULLS FIRST,
                          description NULLS FIRST, tag_list NULLS FIRST)::INTEGER AS row_no, *
FROM ${clean_batch}
QUALIFY row_no <= 20
