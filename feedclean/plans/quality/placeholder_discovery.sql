SELECT field_name, field_value, count(DISTINCT unique_id) AS pin_total,
       count(DISTINCT unique_id) / (SELECT count(DISTINCT unique_id) FROM raw_pins) AS pin_share,
       EXISTS (FROM placeholder_rules r
               WHERE r.field_name = c.field_name AND r.placeholder = c.field_value) AS is_listed
FROM ${placeholder_cells raw_pins} c
WHERE field_name <> 'follower_count' AND field_value IS NOT NULL
GROUP BY field_name, field_value
HAVING pin_total >= 3 AND pin_total * 1000 >= (SELECT count(DISTINCT unique_id) FROM raw_pins)
