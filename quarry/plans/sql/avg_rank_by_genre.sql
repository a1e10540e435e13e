WITH mg AS (SELECT DISTINCT m.id, m.rank, g.genre FROM movies m, unnest(m.genres) AS g(genre) WHERE m.rank IS NOT NULL)
SELECT genre, COUNT(*) AS n_rated, AVG(rank) AS mean_rank FROM mg GROUP BY genre
