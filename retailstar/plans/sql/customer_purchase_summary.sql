-- uses: standard_star
SELECT f.customer_id_nk, c.generation_cohort,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue,
       CAST(count(DISTINCT f.full_date) AS BIGINT) AS active_days,
       min(f.full_date) AS first_date, max(f.full_date) AS last_date,
       CAST(count(*) FILTER (WHERE f.sales_channel_id = 2) AS BIGINT) AS online_lines
FROM facts f JOIN dim_customer c USING (customer_id_nk)
GROUP BY f.customer_id_nk, c.generation_cohort
ORDER BY f.customer_id_nk
