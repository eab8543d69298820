-- Each sale date keeps the resolvable lines of the last delivery (arrival day) that carried it.
WITH resolvable AS (
    SELECT *, CAST(received_at AS DATE) AS delivery FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM shoppers)
      AND article_id IN (SELECT article_id FROM articles)
), last_delivery AS (
    SELECT t_dat, max(delivery) AS delivery FROM resolvable GROUP BY 1
)
SELECT r.t_dat AS full_date, r.customer_id AS customer_id_nk,
       CASE WHEN length(CAST(article_id AS VARCHAR)) < 10 THEN lpad(CAST(article_id AS VARCHAR), 10, '0') ELSE CAST(article_id AS VARCHAR) END AS article_id_nk, r.sales_channel_id, CAST(r.price AS DECIMAL(10, 6)) AS price
FROM resolvable r JOIN last_delivery l ON l.t_dat = r.t_dat AND l.delivery = r.delivery
