SELECT MIN(name) AS name, COUNT(*) AS n_movies, COUNT(DISTINCT year) AS n_years, MIN(id) AS min_id
FROM movies GROUP BY strip_accents(lower(name)) HAVING COUNT(*) >= 2
