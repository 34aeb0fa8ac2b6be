FROM ${records}
QUALIFY row_number() OVER (
  PARTITION BY archive_day, replace(unique_id, '-', '_') ORDER BY seq DESC) = 1
