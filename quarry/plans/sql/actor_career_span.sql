WITH r AS (SELECT DISTINCT * FROM movie_roles)
SELECT r.actor_id, MIN(m.year) AS first_year, MAX(m.year) AS last_year, COUNT(DISTINCT r.movie_id) AS n_movies, COUNT(*) AS n_credits
FROM r JOIN movies m ON m.id = r.movie_id WHERE m.year IS NOT NULL GROUP BY r.actor_id
