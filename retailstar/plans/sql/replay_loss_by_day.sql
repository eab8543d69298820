-- All resolvable lines of a sale date against those of its last delivery.
WITH received AS (
    SELECT t_dat, CAST(received_at AS DATE) AS delivery, CAST(price AS DECIMAL(10, 6)) AS price FROM purchases
    WHERE year(t_dat) = 2019 AND customer_id IN (SELECT customer_id FROM shoppers) AND article_id IN (SELECT article_id FROM articles)
      AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
), marked AS (
    SELECT *, delivery = max(delivery) OVER (PARTITION BY t_dat) AS stays FROM received
)
SELECT t_dat AS full_date, count(*) AS received_lines, count(*) FILTER (stays) AS stored_lines, count(*) FILTER (NOT stays) AS lost_lines,
       CAST(coalesce(sum(price) FILTER (NOT stays), 0) AS DECIMAL(20, 6)) AS lost_revenue, max(delivery) AS last_delivery
FROM marked GROUP BY 1
