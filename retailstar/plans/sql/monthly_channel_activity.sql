-- uses: standard_star
SELECT make_date(f.month_key // 100, f.month_key % 100, 1) AS sales_month, f.sales_channel_id,
       CAST(count(DISTINCT f.customer_id_nk) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS sales_count, CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue
FROM facts f
GROUP BY f.month_key, f.sales_channel_id
ORDER BY sales_month, sales_channel_id
