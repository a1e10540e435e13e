WITH mg AS (SELECT DISTINCT m.id, g.genre FROM movies m, unnest(m.genres) AS g(genre))
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS n_movies
FROM mg a JOIN mg b ON a.id = b.id AND a.genre < b.genre GROUP BY 1, 2
