WITH r AS (SELECT DISTINCT * FROM movie_roles),
     c AS (SELECT CAST(floor(m.year / 10) * 10 AS INTEGER) AS decade, r.actor_id, COUNT(*) AS n_credits
           FROM r JOIN movies m ON m.id = r.movie_id WHERE m.year IS NOT NULL GROUP BY 1, 2),
     k AS (SELECT *, CAST(RANK() OVER (PARTITION BY decade ORDER BY n_credits DESC) AS INTEGER) AS actor_ranking FROM c)
SELECT * FROM k WHERE actor_ranking <= 10
