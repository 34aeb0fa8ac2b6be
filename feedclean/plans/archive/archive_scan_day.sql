FROM ${archive_write} WHERE archive_day = DATE '2024-01-05'
