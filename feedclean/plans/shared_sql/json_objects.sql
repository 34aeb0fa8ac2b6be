-- Adds doc: the body as JSON if it is an object, else null.
SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
FROM $input
