-- uses: standard_star
WITH per AS (
    SELECT f.month_key, c.generation_cohort, sum(f.micros) AS rev_u
    FROM facts f JOIN dim_customer c USING (customer_id_nk)
    WHERE c.generation_cohort IS NOT NULL
    GROUP BY 1, 2
), lagged AS (
    SELECT *, lag(rev_u) OVER (PARTITION BY generation_cohort ORDER BY month_key) AS prev_u FROM per
), growth AS (
    SELECT make_date(month_key // 100, month_key % 100, 1) AS sales_month, generation_cohort,
           CASE WHEN prev_u IS NULL OR prev_u = 0 THEN NULL ELSE CAST(CAST(sign((rev_u - prev_u) * prev_u) * ((abs(rev_u - prev_u) * 20000 + abs(prev_u)) // (2 * abs(prev_u))) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS growth_pct
    FROM lagged
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY generation_cohort ORDER BY growth_pct DESC, sales_month) AS r,
              row_number() OVER (PARTITION BY generation_cohort ORDER BY growth_pct ASC, sales_month) AS f
    FROM growth WHERE growth_pct IS NOT NULL
)
SELECT generation_cohort, 'rise' AS direction, sales_month, growth_pct FROM ranked WHERE r = 1
UNION ALL
SELECT generation_cohort, 'fall' AS direction, sales_month, growth_pct FROM ranked WHERE f = 1
ORDER BY generation_cohort, direction
