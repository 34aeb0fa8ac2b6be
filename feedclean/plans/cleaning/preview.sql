SELECT row_number() OVER (ORDER BY seq)::INTEGER AS row_no, * EXCLUDE (archive_day)
FROM ${records}
QUALIFY row_no <= 20
