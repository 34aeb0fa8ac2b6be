WITH once AS (SELECT *, count(*) AS copy_total FROM raw_pins GROUP BY ALL), lost AS (
  SELECT seq, coalesce(string_agg(field_name, ',' ORDER BY field_name)
                       FILTER (field_value = placeholder), '') AS nulled_fields
  FROM ${placeholder_cells once}
  GROUP BY seq
), judged AS (
  SELECT *, min(seq) OVER (PARTITION BY unique_id, title, description, tag_list) AS first_seq
  FROM ${nulled once}
)
SELECT seq, unique_id, copy_total,
       CASE WHEN is_sparse THEN 'sparse' WHEN seq = first_seq THEN 'kept'
            ELSE 'duplicate' END AS outcome,
       if(is_sparse, NULL, first_seq) AS survivor_seq, nulled_fields,
       follower_count IS NOT NULL AND ${count_value follower_count} IS NULL AS count_unreadable
FROM judged JOIN lost USING (seq)
