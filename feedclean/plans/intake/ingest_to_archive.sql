SELECT ${day_folder received_ts} AS day_folder, * EXCLUDE (request_id, received_ts)
FROM ${accepted_requests}
