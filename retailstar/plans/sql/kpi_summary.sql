-- uses: standard_star
SELECT CAST(sum(f.price) AS DECIMAL(20, 6)) AS total_revenue,
       CAST(count(DISTINCT f.customer_id_nk) AS BIGINT) AS active_customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(CAST((sum(f.micros) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * CAST(0.0000000001 AS DECIMAL(11, 10)) AS DECIMAL(14, 10)) END AS avg_ticket
FROM facts f
