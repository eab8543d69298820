-- One validated load per year; each customer's final row comes from the latest year it bought in.
WITH valid_lines AS (
    SELECT *, CAST(year(t_dat) AS INTEGER) AS load_year FROM purchases
    WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
), year_buyers AS (
    SELECT b.load_year, s.customer_id, CASE WHEN isnan(s.age) THEN NULL ELSE s.age END AS age
    FROM (SELECT DISTINCT load_year, customer_id FROM valid_lines) b JOIN shoppers s ON s.customer_id = b.customer_id
), year_fill AS (
    SELECT load_year, median(age) AS fill FROM year_buyers GROUP BY 1
), final_customer AS (
    SELECT b.customer_id, coalesce(b.age, f.fill) AS filled
    FROM year_buyers b JOIN year_fill f USING (load_year)
    QUALIFY row_number() OVER (PARTITION BY b.customer_id ORDER BY b.load_year DESC) = 1
)
SELECT v.t_dat AS full_date, v.customer_id AS customer_id_nk, CASE WHEN length(CAST(article_id AS VARCHAR)) < 10 THEN lpad(CAST(article_id AS VARCHAR), 10, '0') ELSE CAST(article_id AS VARCHAR) END AS article_id_nk,
       v.sales_channel_id, CAST(v.price AS DECIMAL(10, 6)) AS price,
       CASE WHEN c.filled < 25 THEN 'Gen Z' WHEN c.filled <= 40 THEN 'Millennial' WHEN c.filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort
FROM valid_lines v JOIN final_customer c ON c.customer_id = v.customer_id
WHERE v.article_id IN (SELECT article_id FROM articles)
