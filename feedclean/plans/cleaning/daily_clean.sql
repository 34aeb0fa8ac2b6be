FROM ${backfill_clean} WHERE archive_day = DATE '2024-01-05'
