CASE WHEN json_type(doc, '$input') IN ('BIGINT', 'UBIGINT')
     THEN TRY_CAST(doc ->> '$input' AS INTEGER) END
