-- uses: standard_star
WITH per AS (
    SELECT f.month_key, upper(trim(a.product_type_name)) AS product_type,
           sum(f.micros) AS rev_u, sum(f.price) AS revenue, count(*) AS sales_count
    FROM facts f JOIN dim_article a USING (article_id_nk)
    GROUP BY 1, 2
), lagged AS (
    SELECT *, lag(rev_u) OVER (PARTITION BY product_type ORDER BY month_key) AS prev_u,
              lag(revenue) OVER (PARTITION BY product_type ORDER BY month_key) AS prev
    FROM per
)
SELECT make_date(month_key // 100, month_key % 100, 1) AS sales_month, product_type,
       CAST(revenue AS DECIMAL(20, 6)) AS revenue, CAST(sales_count AS BIGINT) AS sales_count,
       CAST(prev AS DECIMAL(20, 6)) AS previous_revenue,
       CASE WHEN prev_u IS NULL OR prev_u = 0 THEN NULL ELSE CAST(CAST(sign((rev_u - prev_u) * prev_u) * ((abs(rev_u - prev_u) * 20000 + abs(prev_u)) // (2 * abs(prev_u))) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS growth_pct
FROM lagged
ORDER BY product_type, sales_month
