SELECT delivery_id, id_type, identifier, count(*) AS n_uses, min(line_no) AS first_line_no
FROM identifier_uses ANTI JOIN pseudonyms USING (id_type, identifier) GROUP BY ALL
