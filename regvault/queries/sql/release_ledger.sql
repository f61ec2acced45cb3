SELECT store, next_version AS version, update_type,
    (row_number() OVER (PARTITION BY store ORDER BY c.pos, name))::INT AS pos,
    name, description, operation, if(operation = 'REMOVE', 'DELETED', 'RELEASED') AS release_status
FROM staged_changes c JOIN plan_release USING (store) WHERE is_pending
