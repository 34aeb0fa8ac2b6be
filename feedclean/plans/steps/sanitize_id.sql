SELECT seq, unique_id, replace(unique_id, '-', '_') AS object_name FROM raw_pins
