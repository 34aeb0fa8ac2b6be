WITH last_writes AS ${latest_per_day}, kept AS (
  SELECT archive_day, count(*) FILTER (is_sparse) AS sparse_rows,
         count(*) FILTER (NOT is_sparse) AS clean_rows
  FROM ${nulled last_writes}
  GROUP BY ALL
), arrived AS (
  SELECT archive_day, count(*) AS raw_rows, count(DISTINCT seq) AS once FROM ${records} GROUP BY ALL
)
SELECT archive_day, raw_rows, raw_rows - once AS repeated_rows,
       once - sparse_rows - clean_rows AS overwritten_rows, sparse_rows, clean_rows
FROM arrived JOIN kept USING (archive_day)
