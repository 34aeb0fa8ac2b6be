WITH dated AS ${records}, calendar AS (
  SELECT unnest(generate_series(min(archive_day), max(archive_day), INTERVAL 1 DAY))::DATE
           AS archive_day
  FROM dated
), volumes AS (
  SELECT archive_day, count(DISTINCT seq) AS record_total, count(DISTINCT unique_id) AS pin_total
  FROM calendar LEFT JOIN dated USING (archive_day)
  GROUP BY ALL
)
SELECT archive_day, record_total, pin_total, count(run_id) AS attempt_total,
       CASE WHEN bool_or(outcome = 'success') THEN 'done' WHEN attempt_total = 0 THEN 'no_run'
            ELSE 'unfinished' END AS status,
       status <> 'done' AND record_total > 0 AS needs_backfill
FROM volumes LEFT JOIN scheduled_runs ON run_date = archive_day + 1
GROUP BY archive_day, record_total, pin_total
