FROM ${clean_columns served_pins}
