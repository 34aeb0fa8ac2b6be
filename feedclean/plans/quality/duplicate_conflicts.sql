SELECT min(seq) AS survivor_seq, unique_id, count(*) AS record_total,
       concat_ws(',', ${if_several category}, ${if_several downloaded},
                 ${if_several follower_count}, ${if_several image_src},
                 ${if_several is_image_or_video}, ${if_several save_location}) AS conflicting_fields,
       min(follower_count) AS min_followers, max(follower_count) AS max_followers
FROM ${usable_records}
GROUP BY unique_id, title, description, tag_list
HAVING conflicting_fields <> ''
