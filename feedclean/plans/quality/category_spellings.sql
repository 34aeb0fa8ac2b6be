WITH spellings AS (
  SELECT category, count(DISTINCT seq) AS record_total FROM raw_pins GROUP BY category
)
SELECT *, first_value(category) OVER alike AS usual_spelling,
       first_value(record_total) OVER alike AS usual_total
FROM spellings
WINDOW alike AS (PARTITION BY regexp_extract_all(lower(category), '[^ _-]+')
                 ORDER BY record_total DESC, category)
QUALIFY category <> usual_spelling
