WITH uses AS (SELECT category, tag, count(*) AS pin_total FROM ${tag_uses} GROUP BY ALL),
sizes AS (SELECT category, count(*) AS pins FROM ${pin_latest_state} GROUP BY ALL)
SELECT uses.category,
       row_number() OVER (PARTITION BY uses.category
                          ORDER BY pin_total DESC, tag)::INTEGER AS rank_no,
       tag, pin_total, pin_total / pins AS pin_share
FROM uses JOIN sizes ON uses.category IS NOT DISTINCT FROM sizes.category
QUALIFY rank_no <= 20
