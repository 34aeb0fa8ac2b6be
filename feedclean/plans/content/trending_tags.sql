WITH uses AS (
  SELECT archive_day, tag, count(*) AS day_pins
  FROM (SELECT archive_day, unnest(${tags}) AS tag FROM ${backfill_clean})
  GROUP BY ALL
), compared AS (
  SELECT u.archive_day, u.tag, u.day_pins, coalesce(sum(b.day_pins), 0)::BIGINT AS prior_pins,
         7 * u.day_pins - prior_pins AS rise
  FROM uses u LEFT JOIN uses b ON b.tag = u.tag AND u.archive_day - b.archive_day BETWEEN 1 AND 7
  GROUP BY u.archive_day, u.tag, u.day_pins
)
SELECT archive_day,
       row_number() OVER (PARTITION BY archive_day ORDER BY rise DESC, tag)::INTEGER AS rank_no,
       tag, day_pins, prior_pins, rise
FROM compared
WHERE rise > 0
QUALIFY rank_no <= 10
