WITH d AS (SELECT DISTINCT m.id AS movie_id, u.director_id
           FROM movies m, UNNEST(m.director_ids) AS u(director_id)
           WHERE u.director_id IS NOT NULL),
     a AS (SELECT DISTINCT movie_id, actor_id FROM movie_roles)
SELECT d.director_id, a.actor_id, COUNT(*) AS n_movies
FROM d JOIN a ON d.movie_id = a.movie_id
GROUP BY 1, 2
ORDER BY n_movies DESC, director_id, actor_id
LIMIT 100
