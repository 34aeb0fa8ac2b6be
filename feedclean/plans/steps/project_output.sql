WITH pins AS ${cleaned raw_pins}
FROM ${clean_columns pins}
