-- Exact distinct actors; the estimate must stay within 5% (or 5 actors under 100).
SELECT CAST(floor(m.year / 10) * 10 AS INTEGER) AS decade, COUNT(DISTINCT r.actor_id) AS n_actors_est
FROM movie_roles r JOIN movies m ON m.id = r.movie_id WHERE m.year IS NOT NULL GROUP BY 1
