WITH r AS (SELECT DISTINCT * FROM order_reviews),
     h AS (SELECT CAST(review_creation_date AS DATE) AS day, review_score,
                  coalesce(regexp_matches(lower(review_comment_message), 'bom|otimo|gostei|recomendo|excelente'), false)
                  OR coalesce(regexp_matches(lower(review_comment_title), 'bom|otimo|gostei|recomendo|excelente'), false) AS hit
           FROM r)
SELECT day, COUNT(*) AS n_reviews, COUNT(*) FILTER (WHERE hit) AS n_hits, AVG(review_score) FILTER (WHERE hit) AS hit_mean
FROM h GROUP BY day
