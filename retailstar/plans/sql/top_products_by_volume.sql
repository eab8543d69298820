-- uses: standard_star
WITH g AS (
    SELECT c.generation_cohort, upper(trim(a.product_type_name)) AS product_type,
           count(*) AS sales_count, sum(f.price) AS revenue
    FROM facts f JOIN dim_customer c USING (customer_id_nk) JOIN dim_article a USING (article_id_nk)
    WHERE c.generation_cohort IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, dense_rank() OVER (PARTITION BY generation_cohort ORDER BY sales_count DESC) AS rk FROM g
)
SELECT generation_cohort, product_type, CAST(sales_count AS BIGINT) AS sales_count,
       CAST(revenue AS DECIMAL(20, 6)) AS revenue, CAST(rk AS INTEGER) AS volume_rank
FROM r WHERE rk <= 3
ORDER BY generation_cohort, volume_rank
