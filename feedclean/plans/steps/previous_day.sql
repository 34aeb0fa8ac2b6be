SELECT run_id, run_date, run_date - 1 AS archive_day,
       (SELECT count(*) FROM ${records} r WHERE r.archive_day = run_date - 1) AS raw_rows
FROM scheduled_runs
