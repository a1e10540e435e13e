-- State codes with enough keyword reviews, and their means.
WITH r AS (SELECT DISTINCT * FROM order_reviews),
     o AS (SELECT DISTINCT * FROM shop_orders),
     j AS (
       SELECT g.state, g.state_name, r.review_score,
              coalesce(contains(lower(r.review_comment_message), 'bom') OR contains(lower(r.review_comment_message), 'otimo')
                OR contains(lower(r.review_comment_message), 'gostei') OR contains(lower(r.review_comment_message), 'recomendo')
                OR contains(lower(r.review_comment_message), 'excelente'), false)
              OR coalesce(contains(lower(r.review_comment_title), 'bom') OR contains(lower(r.review_comment_title), 'otimo')
                OR contains(lower(r.review_comment_title), 'gostei') OR contains(lower(r.review_comment_title), 'recomendo')
                OR contains(lower(r.review_comment_title), 'excelente'), false) AS hit
       FROM r LEFT JOIN o USING (order_id)
       LEFT JOIN customers c USING (customer_id)
       LEFT JOIN geo g ON c.customer_zip_code_prefix = g.zip_code_prefix),
     m AS (
       SELECT state, MAX(state_name) AS state_name, AVG(review_score) AS overall_mean,
              AVG(review_score) FILTER (hit) AS positive_mean, COUNT(review_score) FILTER (hit) AS n_reviews
       FROM j GROUP BY state)
SELECT state, state_name, positive_mean, n_reviews, CASE WHEN state_name IS NOT NULL THEN overall_mean END AS overall_mean,
       positive_mean - CASE WHEN state_name IS NOT NULL THEN overall_mean END AS diff
FROM m WHERE n_reviews >= 31
ORDER BY diff DESC NULLS LAST, state ASC NULLS FIRST
