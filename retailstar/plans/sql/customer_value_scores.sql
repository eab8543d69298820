-- uses: full_history_load
, customers AS (
    SELECT customer_id_nk, generation_cohort, CAST((SELECT max(full_date) FROM full_history_load) - max(full_date) AS INTEGER) AS recency_days,
           count(DISTINCT full_date) AS purchase_days, CAST(sum(price) AS DECIMAL(20, 6)) AS revenue
    FROM full_history_load GROUP BY 1, 2
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers
