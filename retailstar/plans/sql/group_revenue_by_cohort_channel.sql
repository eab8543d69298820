-- uses: standard_star
WITH g AS (
    SELECT c.generation_cohort, f.sales_channel_id, upper(trim(a.product_group_name)) AS product_group,
           sum(f.price) AS revenue, count(*) AS sales_count
    FROM facts f JOIN dim_customer c USING (customer_id_nk) JOIN dim_article a USING (article_id_nk)
    WHERE c.generation_cohort IS NOT NULL
    GROUP BY 1, 2, 3
), t AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY generation_cohort, sales_channel_id) AS DECIMAL(20, 6)) AS total FROM g
)
SELECT generation_cohort, sales_channel_id, product_group, CAST(revenue AS DECIMAL(20, 6)) AS revenue,
       CAST(sales_count AS BIGINT) AS sales_count,
       CASE WHEN total = 0 THEN NULL ELSE CAST(CAST(revenue AS DECIMAL(20, 6)) AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share
FROM t
ORDER BY generation_cohort, sales_channel_id, revenue DESC
