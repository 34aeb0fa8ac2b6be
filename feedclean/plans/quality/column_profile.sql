WITH raw AS (FROM raw_pins), clean AS ${clean_batch}
FROM ${profile raw} UNION ALL FROM ${profile clean}
