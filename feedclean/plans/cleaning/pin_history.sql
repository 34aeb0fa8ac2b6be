WITH marked AS (
  SELECT *, [title, description, tag_list] IS DISTINCT FROM lag([title, description, tag_list])
              OVER (PARTITION BY unique_id ORDER BY ingest_ts, seq) AS is_edit
  FROM ${usable_records}
), numbered AS (
  SELECT *, count(*) FILTER (is_edit)
              OVER (PARTITION BY unique_id ORDER BY ingest_ts, seq) AS version_no
  FROM marked
)
SELECT unique_id, version_no, title, description, tag_list, min(ingest_ts) AS valid_from,
       lead(min(ingest_ts)) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
       count(*) AS record_total
FROM numbered
GROUP BY unique_id, version_no, title, description, tag_list
