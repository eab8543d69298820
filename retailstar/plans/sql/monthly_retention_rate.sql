-- uses: standard_star
WITH active AS (
    SELECT DISTINCT f.customer_id_nk, c.generation_cohort,
           year(f.full_date) * 12 + month(f.full_date) - 1 AS m
    FROM facts f JOIN dim_customer c USING (customer_id_nk)
    WHERE c.generation_cohort IS NOT NULL
), last_month AS (
    SELECT max(year(full_date) * 12 + month(full_date) - 1) AS m FROM facts
), previous AS (
    SELECT customer_id_nk, generation_cohort, m + 1 AS m FROM active
), g AS (
    SELECT p.m, p.generation_cohort, count(*) AS previous_active, count(a.customer_id_nk) AS retained
    FROM previous p LEFT JOIN active a ON a.customer_id_nk = p.customer_id_nk AND a.m = p.m
    WHERE p.m <= (SELECT m FROM last_month)
    GROUP BY 1, 2
)
SELECT make_date(m // 12, m % 12 + 1, 1) AS sales_month, generation_cohort,
       CAST(previous_active AS BIGINT) AS previous_active, CAST(retained AS BIGINT) AS retained,
       CAST(retained AS DOUBLE) / CAST(previous_active AS DOUBLE) AS retention_rate
FROM g
ORDER BY generation_cohort, sales_month
