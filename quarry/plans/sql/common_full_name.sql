(SELECT 'actors' AS people, MIN(first_name || last_name) AS full_name, COUNT(*) AS n_name FROM actors
 WHERE first_name || last_name IS NOT NULL
 GROUP BY strip_accents(lower(first_name || last_name)) ORDER BY n_name DESC, strip_accents(lower(first_name || last_name)) LIMIT 1)
UNION ALL
(SELECT 'directors', MIN(first_name || last_name), COUNT(*) AS n_name FROM directors
 WHERE first_name || last_name IS NOT NULL
 GROUP BY strip_accents(lower(first_name || last_name)) ORDER BY n_name DESC, strip_accents(lower(first_name || last_name)) LIMIT 1)
