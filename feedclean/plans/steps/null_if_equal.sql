SELECT seq, title FROM ${nulled raw_pins}
