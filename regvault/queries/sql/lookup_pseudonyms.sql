SELECT id_type, identifier, count(*) AS n_uses,
    ('0x' || left(sha256(id_type || ':' || identifier), 12))::BIGINT AS pseudonym
FROM identifier_uses GROUP BY id_type, identifier
