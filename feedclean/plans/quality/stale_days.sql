WITH cleaned AS (
  SELECT run_date - 1 AS archive_day, max(${utc started_ts}) AS cleaned_ts
  FROM scheduled_runs
  WHERE outcome = 'success'
  GROUP BY ALL
), logged AS (
  SELECT seq, ${utc arrived_ts} AS logged_ts FROM pin_arrivals
), firsts AS (
  SELECT seq, archive_day,
         min(logged_ts) FILTER (abs(logged_ts::DATE - archive_day) <= 180) AS first_ts
  FROM ${records} LEFT JOIN logged USING (seq)
  GROUP BY ALL
)
SELECT archive_day, cleaned_ts, count(*) AS record_total,
       count(*) FILTER (first_ts > cleaned_ts) AS late_total,
       count(*) FILTER (first_ts IS NULL) AS unknown_total, late_total > 0 AS needs_rerun
FROM cleaned JOIN firsts USING (archive_day)
GROUP BY archive_day, cleaned_ts
