-- uses: full_history_load
, monthly AS (
    SELECT customer_id_nk, generation_cohort, CAST(date_trunc('month', full_date) AS DATE) AS month, sum(price) AS spent
    FROM full_history_load GROUP BY 1, 2, 3
), firsts AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id_nk) AS first_month FROM monthly
), cohorts AS (
    SELECT generation_cohort, first_month, count(*) AS new_customers FROM firsts WHERE month = first_month GROUP BY 1, 2
), grid AS (
    SELECT *, CAST(unnest(range(0, 1 + date_diff('month', first_month, (SELECT max(month) FROM monthly)))) AS INTEGER) AS months_since FROM cohorts
)
SELECT g.generation_cohort, g.first_month, g.months_since, g.new_customers, count(f.month) AS active_customers,
       count(f.month) / g.new_customers AS retention_rate, CAST(coalesce(sum(f.spent), 0) AS DECIMAL(20, 6)) AS revenue
FROM grid g LEFT JOIN firsts f ON f.generation_cohort IS NOT DISTINCT FROM g.generation_cohort AND f.first_month = g.first_month
     AND date_diff('month', f.first_month, f.month) = g.months_since
GROUP BY 1, 2, 3, 4
