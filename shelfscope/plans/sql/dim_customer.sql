-- uses: loadable_batch
SELECT DISTINCT customer_id, customer_id NOT IN (SELECT customer_id FROM reviewer) AS is_new
FROM batch_review
