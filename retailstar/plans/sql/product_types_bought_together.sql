WITH baskets AS (
    SELECT * FROM receipts WHERE receipt_id IN (SELECT receipt_id FROM receipt_lines)
), buyers AS (
    SELECT customer_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM shoppers WHERE customer_id IN (SELECT customer_id FROM baskets)
), cohorts AS (
    SELECT customer_id, CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial' WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort
    FROM (SELECT customer_id, coalesce(age, (SELECT median(age) FROM buyers)) AS filled FROM buyers)
), named AS (
    SELECT receipt_id, coalesce(generation_cohort, '') AS cohort FROM baskets LEFT JOIN cohorts USING (customer_id)
), types AS (
    SELECT DISTINCT receipt_id, cohort, upper(trim(product_type_name, ' ' || chr(9))) AS type
    FROM named JOIN receipt_lines USING (receipt_id) JOIN articles USING (article_id) WHERE product_type_name IS NOT NULL
), totals AS (
    SELECT cohort, count(*) AS n FROM named GROUP BY 1
), single AS (
    SELECT cohort, type, count(*) AS n FROM types GROUP BY 1, 2
), pairs AS (
    SELECT a.cohort, a.type AS type_a, b.type AS type_b, count(*) AS n
    FROM types a JOIN types b ON a.receipt_id = b.receipt_id AND a.type < b.type GROUP BY 1, 2, 3
)
SELECT nullif(p.cohort, '') AS generation_cohort, type_a, type_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       p.n * t.n / (a.n * b.n) AS lift
FROM pairs p JOIN totals t ON t.cohort = p.cohort
JOIN single a ON a.cohort = p.cohort AND a.type = type_a JOIN single b ON b.cohort = p.cohort AND b.type = type_b
