-- uses: standard_star
WITH start_dim AS (
    SELECT customer_id AS customer_id_nk, filled FROM year_customers WHERE load_year = 2019
), deliveries AS (
    SELECT DISTINCT * FROM shopper_updates
), delivery_fill AS (
    SELECT delivered_on, median(CASE WHEN isnan(age) THEN NULL ELSE age END) AS fill FROM deliveries GROUP BY 1
), latest AS (
    SELECT d.customer_id AS customer_id_nk,
           coalesce(CASE WHEN isnan(d.age) THEN NULL ELSE d.age END, f.fill) AS filled
    FROM deliveries d JOIN delivery_fill f USING (delivered_on)
    QUALIFY row_number() OVER (PARTITION BY d.customer_id ORDER BY d.delivered_on DESC) = 1
), after_dim AS (
    SELECT customer_id_nk, filled FROM latest
    UNION ALL
    SELECT customer_id_nk, filled FROM start_dim WHERE customer_id_nk NOT IN (SELECT customer_id_nk FROM latest)
), per_customer AS (
    SELECT customer_id_nk, sum(price) AS revenue FROM facts GROUP BY 1
)
SELECT c.generation_cohort AS cohort_before,
       CASE WHEN a.customer_id_nk IS NULL THEN NULL
            WHEN a.filled < 25 THEN 'Gen Z' WHEN a.filled <= 40 THEN 'Millennial'
            WHEN a.filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS cohort_after,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(p.revenue) AS DECIMAL(20, 6)) AS revenue
FROM per_customer p JOIN dim_customer c USING (customer_id_nk)
LEFT JOIN after_dim a USING (customer_id_nk)
GROUP BY 1, 2
ORDER BY 1, 2
