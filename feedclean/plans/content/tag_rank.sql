WITH RECURSIVE uses AS ${tag_uses}, links AS (
  SELECT a.tag, b.tag AS neighbour, count(*) AS weight
  FROM uses a JOIN uses b ON a.unique_id = b.unique_id AND a.tag <> b.tag
  GROUP BY ALL
), nodes AS (
  SELECT tag, count(*) AS neighbour_total, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
  FROM links
  GROUP BY tag
), scores AS (
  SELECT 0 AS step, tag, 1::DOUBLE / n AS score FROM nodes
  UNION ALL
  SELECT step + 1, neighbour, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * weight / strength)
  FROM scores JOIN nodes USING (tag) JOIN links USING (tag)
  WHERE step < 20
  GROUP BY step, neighbour, n
)
SELECT tag, neighbour_total, strength, score FROM nodes JOIN scores USING (tag) WHERE step = 20
