WITH topic AS ${messages}
SELECT DISTINCT unique_id, title, description, tag_list FROM ${nulled topic} WHERE status = 'ok'
