SELECT COUNT(DISTINCT genre) AS n_genre FROM movies m, unnest(m.genres) AS g(genre)
GROUP BY m.id ORDER BY n_genre DESC
