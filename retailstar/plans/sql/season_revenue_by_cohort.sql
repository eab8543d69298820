-- uses: standard_star
SELECT d.year, d.season, c.generation_cohort,
       CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue,
       CAST(count(DISTINCT f.customer_id_nk) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS sales_count
FROM facts f JOIN dim_date d USING (date_sk) JOIN dim_customer c USING (customer_id_nk)
WHERE c.generation_cohort IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
