-- uses: full_history_load
WITH days AS (
    SELECT DISTINCT full_date, customer_id_nk, generation_cohort, sales_channel_id = 2 AS online FROM full_history_load
), calendar AS (
    SELECT CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE) AS as_of FROM days
), windows AS (
    SELECT as_of, generation_cohort, window_days
    FROM calendar, (SELECT DISTINCT generation_cohort FROM days), (SELECT unnest([7, 28, 365]) AS window_days)
)
SELECT w.as_of, w.generation_cohort, w.window_days, count(DISTINCT d.customer_id_nk) AS active_customers,
       count(DISTINCT d.customer_id_nk) FILTER (d.online) AS online_customers
FROM windows w LEFT JOIN days d ON d.generation_cohort = w.generation_cohort AND d.full_date <= w.as_of AND d.full_date > w.as_of - w.window_days
GROUP BY ALL
