SELECT seq, downloaded <> 0 AS downloaded FROM raw_pins
