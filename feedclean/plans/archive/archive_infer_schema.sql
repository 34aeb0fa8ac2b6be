WITH members AS (
  SELECT e.key AS field_name, CASE
    WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE
      WHEN NOT regexp_full_match(e.value::VARCHAR, '-?[0-9]+') THEN 'double'
      WHEN TRY_CAST(e.value::VARCHAR AS BIGINT) IS NULL THEN 'decimal' ELSE 'bigint' END
    WHEN e.type = 'OBJECT' THEN 'struct'
    WHEN e.type = 'VARCHAR' THEN 'string'
    WHEN e.type <> 'NULL' THEN lower(e.type) END AS kind
  FROM ${json_objects archive_objects}, json_each(doc) e
  WHERE ends_with(object_key, '.json')
)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'decimal')) THEN 'decimal'
            WHEN bool_and(kind IN ('bigint', 'decimal', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       row_number() OVER (ORDER BY field_name)::INTEGER AS field_no
FROM members
GROUP BY field_name
