-- uses: standard_star
WITH per AS (
    SELECT f.month_key, c.generation_cohort,
           count(DISTINCT f.customer_id_nk) AS active_customers,
           sum(f.micros) AS rev_u, sum(f.price) AS revenue
    FROM facts f JOIN dim_customer c USING (customer_id_nk)
    WHERE c.generation_cohort IS NOT NULL
    GROUP BY 1, 2
), lagged AS (
    SELECT *, lag(rev_u) OVER (PARTITION BY generation_cohort ORDER BY month_key) AS prev_u,
              lag(revenue) OVER (PARTITION BY generation_cohort ORDER BY month_key) AS prev
    FROM per
)
SELECT make_date(month_key // 100, month_key % 100, 1) AS sales_month, generation_cohort,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(revenue AS DECIMAL(20, 6)) AS revenue,
       CAST(prev AS DECIMAL(20, 6)) AS previous_revenue,
       CASE WHEN prev_u IS NULL OR prev_u = 0 THEN NULL ELSE CAST(CAST(sign((rev_u - prev_u) * prev_u) * ((abs(rev_u - prev_u) * 20000 + abs(prev_u)) // (2 * abs(prev_u))) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS growth_pct
FROM lagged
ORDER BY generation_cohort, sales_month DESC
