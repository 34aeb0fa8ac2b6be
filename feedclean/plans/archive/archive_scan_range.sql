FROM ${archive_write} WHERE archive_day BETWEEN DATE '2023-12-26' AND DATE '2024-01-05'
