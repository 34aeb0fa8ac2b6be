-- The cleaned raw records, without repeated rows.
WITH once AS (SELECT DISTINCT * FROM ${records})
FROM ${cleaned once}
