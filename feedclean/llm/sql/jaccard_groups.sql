WITH RECURSIVE copies AS (
  SELECT doc_id, coalesce(text, '') AS whole,
    min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS original_id
  FROM documents
), worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(whole, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM copies WHERE doc_id = original_id
), sets AS (
  SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 4, 1)),
    lambda n: array_to_string(words[n + 1:n + 5], ' '))) AS shingles
  FROM worded WHERE len(words) > 0
), members AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
  SELECT a.doc_id, b.doc_id AS other_id
  FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached (doc_id, reached_id) AS (
  SELECT doc_id, doc_id FROM sets
  UNION
  SELECT links.doc_id, reached_id FROM links JOIN reached ON other_id = reached.doc_id
)
SELECT copies.doc_id, coalesce(len(shingles), 0) AS n_shingles,
  coalesce((SELECT min(reached_id) FROM reached WHERE reached.doc_id = original_id), copies.doc_id)
    AS component_id,
  original_id
FROM copies LEFT JOIN sets ON sets.doc_id = original_id
