WITH batch AS (
    SELECT customer_id, article_id, price FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
), tagged AS (
    SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
                   WHEN article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL) THEN 'unknown_article' END AS reason
    FROM batch
)
SELECT reason, CAST(count(*) AS BIGINT) AS lines, CAST(sum(CAST(price AS DECIMAL(10, 6))) AS DECIMAL(20, 6)) AS revenue
FROM tagged WHERE reason IS NOT NULL
GROUP BY reason
ORDER BY reason
