-- One row for each tag of each pin's current state.
SELECT unique_id, category, unnest(${tags}) AS tag FROM ${pin_latest_state}
