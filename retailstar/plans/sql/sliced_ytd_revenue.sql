-- uses: standard_star
WITH g AS (
    SELECT CAST(f.month_key // 100 AS INTEGER) AS year, CAST(f.month_key % 100 AS INTEGER) AS month,
           c.generation_cohort, f.sales_channel_id, sum(f.price) AS revenue
    FROM facts f JOIN dim_customer c USING (customer_id_nk)
    WHERE c.generation_cohort IN ('Gen Z', 'Millennial')
      AND f.full_date BETWEEN DATE '2019-03-01' AND DATE '2020-02-29'
    GROUP BY 1, 2, 3, 4
)
SELECT year, month, generation_cohort, sales_channel_id, CAST(revenue AS DECIMAL(20, 6)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY year, generation_cohort, sales_channel_id ORDER BY month
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 6)) AS ytd_revenue
FROM g
ORDER BY year DESC, month DESC, generation_cohort, sales_channel_id
