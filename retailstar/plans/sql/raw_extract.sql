WITH year_lines AS (
    SELECT t_dat, customer_id, article_id, price, sales_channel_id
    FROM purchases WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01'
), ranked AS (
    SELECT customer_id, row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) AS rn, count(*) OVER () AS n
    FROM (SELECT DISTINCT customer_id FROM year_lines WHERE customer_id IS NOT NULL)
)
SELECT y.* FROM year_lines y
WHERE y.customer_id IN (SELECT customer_id FROM ranked WHERE rn <= floor(n * CAST(0.05 AS DOUBLE)))
