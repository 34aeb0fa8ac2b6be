WITH uses AS (SELECT unique_id, tag, count(*) OVER (PARTITION BY tag) AS pins FROM ${tag_uses})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_pins, a.pins AS a_pins, b.pins AS b_pins,
       count(*) * (SELECT count(DISTINCT unique_id) FROM uses) / (a.pins * b.pins) AS lift
FROM uses a JOIN uses b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.pins, b.pins
HAVING count(*) >= 3
