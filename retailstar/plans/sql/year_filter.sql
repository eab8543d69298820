SELECT t_dat, customer_id, article_id, price, sales_channel_id, received_at
FROM purchases
WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01'
