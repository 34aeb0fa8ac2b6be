CASE WHEN json_type(doc, '$input') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '$input' END
