WITH dated AS (
  SELECT *, ${utc received_ts}::DATE AS request_day FROM ${coerced pin_requests}
), failures AS (
  SELECT request_day, doc, day_total, unnest(if(doc IS NULL, ['body'], failing)) AS field_name
  FROM (SELECT *, count(*) OVER (PARTITION BY request_day) AS day_total FROM dated)
)
SELECT request_day, field_name,
       CASE WHEN doc IS NULL THEN 'not_object'
            WHEN json_type(doc, field_name) IS NULL THEN 'missing'
            WHEN json_type(doc, field_name) = 'NULL' THEN 'null' ELSE 'bad_value' END AS reason,
       count(*) AS request_total, count(*) / min(day_total) AS day_share
FROM failures
GROUP BY ALL
