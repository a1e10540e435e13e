WITH r AS (SELECT DISTINCT * FROM movie_roles),
     j AS (SELECT CAST(CAST(floor((m.year - 1900) / 10) AS INTEGER) AS VARCHAR) || '0s' AS decade, a.first_name, a.gender
           FROM r JOIN movies m ON m.id = r.movie_id JOIN actors a ON a.id = r.actor_id
           WHERE m.year >= 1900 AND m.year < 2000 AND a.first_name IS NOT NULL),
     c AS (SELECT decade, MIN(first_name) AS first_name, COUNT(*) AS n FROM j GROUP BY decade, strip_accents(lower(first_name))),
     k AS (SELECT first_name, decade, CAST(RANK() OVER (PARTITION BY decade ORDER BY n DESC) AS INTEGER) AS name_ranking FROM c)
SELECT * FROM k WHERE name_ranking <= 5
