SELECT id_type, pseudonym, count(DISTINCT identifier) AS n_identifiers
FROM pseudonyms GROUP BY id_type, pseudonym HAVING n_identifiers > 1
