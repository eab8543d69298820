-- uses: standard_star
WITH per AS (
    SELECT customer_id_nk, month_key, sum(price) AS revenue FROM facts GROUP BY 1, 2
), marked AS (
    SELECT p.*, p.month_key = min(p.month_key) OVER (PARTITION BY p.customer_id_nk) AS is_new
    FROM per p
)
SELECT make_date(m.month_key // 100, m.month_key % 100, 1) AS sales_month, c.generation_cohort,
       CAST(count(*) FILTER (WHERE m.is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT m.is_new) AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(m.revenue) FILTER (WHERE m.is_new), 0) AS DECIMAL(20, 6)) AS new_revenue,
       CAST(coalesce(sum(m.revenue) FILTER (WHERE NOT m.is_new), 0) AS DECIMAL(20, 6)) AS returning_revenue
FROM marked m JOIN dim_customer c USING (customer_id_nk)
WHERE c.generation_cohort IS NOT NULL
GROUP BY m.month_key, c.generation_cohort
ORDER BY generation_cohort, sales_month
