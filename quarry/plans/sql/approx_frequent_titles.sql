SELECT strip_accents(lower(name)) AS title, COUNT(*) AS n_est FROM movies
GROUP BY 1 HAVING COUNT(*) >= 0.001 * (SELECT COUNT(*) FROM movies)
