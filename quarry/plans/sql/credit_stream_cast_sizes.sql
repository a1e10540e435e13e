SELECT movie_id, COUNT(*) AS n_credits, COUNT(DISTINCT actor_id) AS n_actors
FROM (SELECT DISTINCT * FROM movie_roles) GROUP BY movie_id
