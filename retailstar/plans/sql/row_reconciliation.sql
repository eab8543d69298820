WITH batch AS (
    SELECT customer_id, article_id FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
), counts AS (
    SELECT count(*) AS batch_rows,
           count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM shoppers)
                             AND article_id IN (SELECT article_id FROM articles)) AS stored_facts
    FROM batch
)
SELECT CAST(batch_rows AS BIGINT) AS batch_rows, CAST(stored_facts AS BIGINT) AS stored_facts,
       CAST(batch_rows - stored_facts AS BIGINT) AS dropped_in_lookup,
       CASE WHEN stored_facts >= batch_rows THEN 'ok' ELSE 'warn' END AS status
FROM counts
