-- The number behind a count such as 1.5k, worked out by shifting its digits.
CASE WHEN regexp_full_match($input, ' *[0-9]{1,15}([.][0-9]{1,9})?[kMB]? *') THEN TRY_CAST(
  regexp_extract($input, '[0-9]+')
  || left(regexp_extract($input, '[.]([0-9]+)', 1) || '000000000',
          CASE regexp_extract($input, '[kMB]')
            WHEN 'k' THEN 3 WHEN 'M' THEN 6 WHEN 'B' THEN 9 ELSE 0 END)
  AS BIGINT) END
