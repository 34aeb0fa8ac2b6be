SELECT * EXCLUDE (body, doc, failing) REPLACE (${utc received_ts} AS received_ts)
FROM ${coerced pin_requests}
WHERE len(failing) = 0
