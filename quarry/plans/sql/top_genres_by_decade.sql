WITH mg AS (SELECT DISTINCT m.id, m.year, g.genre FROM movies m, unnest(m.genres) AS g(genre)),
     c AS (SELECT genre, CAST(CAST(floor((year - 1900) / 10) AS INTEGER) AS VARCHAR) || '0s' AS decade, COUNT(*) AS n
           FROM mg WHERE year >= 1900 AND year < 2000 GROUP BY 1, 2),
     r AS (SELECT genre, decade, CAST(RANK() OVER (PARTITION BY decade ORDER BY n DESC) AS INTEGER) AS genre_ranking FROM c)
SELECT * FROM r WHERE genre_ranking <= 5
