SELECT * FROM (
    SELECT p.t_dat, p.customer_id, p.article_id, p.price, p.sales_channel_id, p.received_at,
           CASE WHEN p.t_dat IS NULL THEN 'missing_date'
                WHEN p.customer_id IS NULL THEN 'missing_customer'
                WHEN p.price IS NULL THEN 'missing_price'
                WHEN p.price < 0 OR p.price >= 10000 THEN 'price_out_of_range'
                WHEN p.sales_channel_id IS NULL THEN 'missing_channel'
                WHEN p.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
                WHEN p.article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL) THEN 'unknown_article'
           END AS reason
    FROM purchases p
) WHERE reason IS NOT NULL
