WITH r AS (SELECT DISTINCT * FROM order_reviews),
     oc AS (SELECT DISTINCT i.order_id, p.product_category_name_english AS category
            FROM order_items i JOIN products p USING (product_id) WHERE p.product_category_name_english IS NOT NULL),
     j AS (SELECT oc.category, r.review_score,
              coalesce(regexp_matches(lower(r.review_comment_message), 'bom|otimo|gostei|recomendo|excelente'), false)
              OR coalesce(regexp_matches(lower(r.review_comment_title), 'bom|otimo|gostei|recomendo|excelente'), false) AS hit
           FROM r JOIN oc USING (order_id))
SELECT category, AVG(review_score) AS overall_mean,
       AVG(review_score) FILTER (WHERE hit) AS positive_mean,
       COUNT(review_score) FILTER (WHERE hit) AS n_hits,
       AVG(review_score) FILTER (WHERE hit) - AVG(review_score) AS diff
FROM j GROUP BY category
