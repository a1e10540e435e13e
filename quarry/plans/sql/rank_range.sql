SELECT MIN(rank) AS min_rank, MAX(rank) AS max_rank FROM movies WHERE rank IS NOT NULL
