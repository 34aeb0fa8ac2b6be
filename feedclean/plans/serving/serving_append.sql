FROM ${clean_columns served_pins} UNION ALL FROM ${clean_batch}
