WITH r AS (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL),
     w AS (SELECT DISTINCT review_id, order_id, review_score, unnest(regexp_extract_all(strip_accents(lower(review_comment_message)), '\p{L}+')) AS word FROM r)
SELECT word, COUNT(*) AS n_reviews, AVG(review_score) AS mean_score,
       AVG(review_score) - (SELECT AVG(review_score) FROM r) AS lift
FROM w GROUP BY word HAVING COUNT(*) >= 20
