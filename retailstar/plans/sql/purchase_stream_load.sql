-- Final facts of the continuous 2019 load: every valid line whose customer and article resolve.
SELECT t_dat AS full_date, customer_id AS customer_id_nk, CASE WHEN length(CAST(article_id AS VARCHAR)) < 10 THEN lpad(CAST(article_id AS VARCHAR), 10, '0') ELSE CAST(article_id AS VARCHAR) END AS article_id_nk,
       sales_channel_id, CAST(price AS DECIMAL(10, 6)) AS price
FROM purchases
WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01'
  AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM shoppers)
  AND article_id IN (SELECT article_id FROM articles)
