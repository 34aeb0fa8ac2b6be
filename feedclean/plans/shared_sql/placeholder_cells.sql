-- Five rows for each record: every field that has a placeholder, with its value.
SELECT *, unnest(['title', 'description', 'follower_count', 'tag_list', 'image_src']) AS field_name,
       unnest([title, description, follower_count, tag_list, image_src]) AS field_value,
       unnest(['No Title Data Available', 'No description available Story format',
               'User Info Error', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e',
               'Image src error.']) AS placeholder
FROM $input
