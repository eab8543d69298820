-- uses: standard_star
WITH g AS (
    SELECT c.generation_cohort, NULLIF(regexp_extract(upper(a.colour_group_name), '^[A-Z]+'), '') AS main_tone, sum(f.price) AS revenue, count(*) AS sales_count
    FROM facts f JOIN dim_customer c USING (customer_id_nk) JOIN dim_article a USING (article_id_nk)
    WHERE c.generation_cohort IS NOT NULL AND a.colour_group_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT generation_cohort, main_tone, CAST(revenue AS DECIMAL(20, 6)) AS revenue, CAST(sales_count AS BIGINT) AS sales_count,
       CAST(CAST(revenue AS DECIMAL(20, 6)) AS DOUBLE)
         / CAST(CAST(sum(revenue) OVER (PARTITION BY generation_cohort) AS DECIMAL(20, 6)) AS DOUBLE) AS revenue_share
FROM g
ORDER BY generation_cohort, revenue DESC
