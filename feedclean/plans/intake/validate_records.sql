SELECT request_id, len(failing) = 0 AS accepted,
       if(doc IS NULL, 'body', nullif(array_to_string(failing, ','), '')) AS failed_fields,
       a.* EXCLUDE (request_id, received_ts)
FROM ${coerced pin_requests} LEFT JOIN ${accepted_requests} a USING (request_id)
