WITH latest AS ${pin_latest_state}
SELECT *, if(unique_id IN (SELECT unique_id FROM served_pins), 'updated', 'inserted') AS merge_action
FROM ${clean_columns latest}
UNION ALL
SELECT *, 'kept' FROM ${clean_columns served_pins} ANTI JOIN latest USING (unique_id)
