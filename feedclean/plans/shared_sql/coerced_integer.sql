CASE json_type(doc, '$input')
  WHEN 'BOOLEAN' THEN ((doc ->> '$input') = 'true')::INTEGER
  WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract(doc ->> '$input', '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
  ELSE TRY_CAST(trunc(TRY_CAST(doc ->> '$input' AS DOUBLE)) AS INTEGER) END
