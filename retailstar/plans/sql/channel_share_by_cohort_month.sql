-- uses: standard_star
WITH g AS (
    SELECT f.month_key, c.generation_cohort,
           coalesce(sum(f.price) FILTER (WHERE f.sales_channel_id = 1), 0) AS store_revenue,
           coalesce(sum(f.price) FILTER (WHERE f.sales_channel_id = 2), 0) AS online_revenue,
           sum(f.price) AS total_revenue
    FROM facts f JOIN dim_customer c USING (customer_id_nk)
    WHERE c.generation_cohort IS NOT NULL
    GROUP BY 1, 2
)
SELECT make_date(month_key // 100, month_key % 100, 1) AS sales_month, generation_cohort,
       CAST(store_revenue AS DECIMAL(20, 6)) AS store_revenue,
       CAST(online_revenue AS DECIMAL(20, 6)) AS online_revenue,
       CAST(total_revenue AS DECIMAL(20, 6)) AS total_revenue,
       CASE WHEN total_revenue = 0 THEN NULL
            ELSE CAST(CAST(online_revenue AS DECIMAL(20, 6)) AS DOUBLE) / CAST(CAST(total_revenue AS DECIMAL(20, 6)) AS DOUBLE) END AS online_share
FROM g
ORDER BY sales_month, generation_cohort
