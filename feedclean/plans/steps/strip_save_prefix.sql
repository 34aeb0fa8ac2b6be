SELECT seq, replace(save_location, 'Local save in ', '') AS save_location FROM raw_pins
