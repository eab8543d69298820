-- Final state of the running distinct count per month and channel (a null channel is a group).
SELECT CAST(date_trunc('month', t_dat) AS DATE) AS sales_month, sales_channel_id,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM purchases
WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2
