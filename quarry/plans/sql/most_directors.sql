SELECT id, name, CAST(coalesce(len(list_distinct(director_ids)), 0) AS BIGINT) AS n_directors
FROM movies ORDER BY n_directors DESC, id LIMIT 1
