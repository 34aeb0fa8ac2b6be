FROM ${backfill_clean}
WHERE archive_day IN (SELECT run_date - 1 FROM scheduled_runs WHERE outcome = 'success')
