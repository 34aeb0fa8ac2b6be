-- Records with their placeholders made null, and whether that leaves them sparse.
SELECT *, len(list_filter([title, description, tag_list], lambda x: x IS NOT NULL)) < 2 AS is_sparse
FROM (
  SELECT * REPLACE (
    nullif(title, 'No Title Data Available') AS title,
    nullif(description, 'No description available Story format') AS description,
    nullif(follower_count, 'User Info Error') AS follower_count,
    nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
    nullif(image_src, 'Image src error.') AS image_src)
  FROM $input
)
