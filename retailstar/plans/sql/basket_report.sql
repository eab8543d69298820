WITH counted AS (
    SELECT DISTINCT receipt_id, line_no, CAST(price AS DECIMAL(10, 6)) AS price FROM receipt_lines WHERE price >= 0 AND price < 10000
), baskets AS (
    SELECT r.*, l.lines, l.revenue
    FROM receipts r JOIN (SELECT receipt_id, count(*) AS lines, sum(price) AS revenue FROM counted GROUP BY 1) l USING (receipt_id)
), buyers AS (
    SELECT customer_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM shoppers WHERE customer_id IN (SELECT customer_id FROM baskets)
), cohorts AS (
    SELECT customer_id, CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial' WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort
    FROM (SELECT customer_id, coalesce(age, (SELECT median(age) FROM buyers)) AS filled FROM buyers)
)
SELECT CAST(date_trunc('month', t_dat) AS DATE) AS sales_month, generation_cohort, sales_channel_id, count(*) AS baskets,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(revenue) AS DECIMAL(20, 6)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_basket_value, CAST(median(lines) AS DOUBLE) AS median_basket_lines,
       count(*) FILTER (WHERE lines = 1) AS single_line_baskets
FROM baskets LEFT JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
