WITH d AS (SELECT DISTINCT m.id AS movie_id, u.director_id
           FROM movies m, UNNEST(m.director_ids) AS u(director_id)
           WHERE u.director_id IS NOT NULL),
     g AS (SELECT DISTINCT m.id AS movie_id, u.genre
           FROM movies m, UNNEST(m.genres) AS u(genre)
           WHERE u.genre IS NOT NULL),
     t AS (SELECT director_id, COUNT(*) AS n_directed FROM d GROUP BY 1)
SELECT d.director_id, g.genre, COUNT(*) AS n_movies, t.n_directed,
       100.0 * COUNT(*) / t.n_directed AS genre_share
FROM d JOIN g USING (movie_id) JOIN t USING (director_id)
GROUP BY d.director_id, g.genre, t.n_directed
