SELECT CASE WHEN length(CAST(article_id AS VARCHAR)) < 10 THEN lpad(CAST(article_id AS VARCHAR), 10, '0') ELSE CAST(article_id AS VARCHAR) END AS article_id_nk,
       product_type_name, product_group_name, colour_group_name, department_name, index_name
FROM articles
WHERE article_id IN (
    SELECT article_id FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL)
