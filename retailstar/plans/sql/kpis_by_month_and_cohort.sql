-- uses: standard_star
SELECT make_date(f.month_key // 100, f.month_key % 100, 1) AS sales_month, c.generation_cohort,
       CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue,
       CAST(count(DISTINCT f.customer_id_nk) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS sales_count,
       CAST(CAST((sum(f.micros) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * CAST(0.0000000001 AS DECIMAL(11, 10)) AS DECIMAL(14, 10)) AS avg_ticket
FROM facts f JOIN dim_customer c USING (customer_id_nk)
GROUP BY f.month_key, c.generation_cohort
ORDER BY sales_month, generation_cohort
