WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), windows AS (
  SELECT id AS item_id, least(len(words), 10) AS width,
    unnest(list_transform(range(greatest(len(words) - 9, 1)),
      lambda n: array_to_string(words[n + 1:n + 10], ' '))) AS phrase
  FROM worded WHERE is_item AND len(words) > 0
), widths AS (
  SELECT id AS doc_id, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
  FROM worded WHERE NOT is_item
), seen AS (
  SELECT doc_id, width, unnest(range(len(words))) AS start,
    unnest(list_transform(range(len(words)),
      lambda n: array_to_string(words[n + 1:n + width], ' '))) AS phrase
  FROM widths
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
  FROM seen JOIN windows USING (phrase, width)
), found AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  found.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN found ON id = found.doc_id WHERE NOT is_item
