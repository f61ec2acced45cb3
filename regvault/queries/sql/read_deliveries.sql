SELECT delivery_id, line_no, nullif(f[1], '') AS unit_id, nullif(f[2], '') AS value,
    nullif(f[3], '') AS start, nullif(f[4], '') AS stop, nullif(f[5], '') AS extra,
    len(f)::INT AS n_fields
FROM (SELECT *, string_split(line, ';') AS f FROM delivery_lines)
