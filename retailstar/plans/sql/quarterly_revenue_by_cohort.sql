-- uses: standard_star
WITH per AS (
    SELECT CAST(year(f.full_date) AS INTEGER) AS year, CAST(quarter(f.full_date) AS INTEGER) AS quarter,
           c.generation_cohort, sum(f.micros) AS rev_u, sum(f.price) AS revenue,
           count(DISTINCT f.customer_id_nk) AS active_customers
    FROM facts f JOIN dim_customer c USING (customer_id_nk)
    WHERE c.generation_cohort IS NOT NULL
    GROUP BY 1, 2, 3
), lagged AS (
    SELECT *, lag(rev_u) OVER (PARTITION BY generation_cohort ORDER BY year, quarter) AS prev_u,
              lag(revenue) OVER (PARTITION BY generation_cohort ORDER BY year, quarter) AS prev
    FROM per
)
SELECT year, quarter, generation_cohort, CAST(revenue AS DECIMAL(20, 6)) AS revenue,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(prev AS DECIMAL(20, 6)) AS previous_revenue,
       CASE WHEN prev_u IS NULL OR prev_u = 0 THEN NULL ELSE CAST(CAST(sign((rev_u - prev_u) * prev_u) * ((abs(rev_u - prev_u) * 20000 + abs(prev_u)) // (2 * abs(prev_u))) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS growth_pct
FROM lagged
ORDER BY generation_cohort, year, quarter
