SELECT MIN(name) AS name, COUNT(*) AS title_occurrence
FROM movies GROUP BY strip_accents(lower(name))
ORDER BY title_occurrence DESC, strip_accents(lower(name)) LIMIT 1
