-- The whole report worked out anew after every arrival day, compared with the day before.
WITH valid_lines AS (
    SELECT * FROM purchases
    WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
), year_buyers AS (
    SELECT b.load_year, s.customer_id, CASE WHEN isnan(s.age) THEN NULL ELSE s.age END AS age
    FROM (SELECT DISTINCT year(t_dat) AS load_year, customer_id FROM valid_lines) b JOIN shoppers s USING (customer_id)
), cohorts AS (
    SELECT customer_id, CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial' WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort
    FROM (SELECT customer_id, load_year, coalesce(age, median(age) OVER (PARTITION BY load_year)) AS filled FROM year_buyers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_year DESC) = 1
), facts AS (
    SELECT CAST(received_at AS DATE) AS arrived, CAST(date_trunc('month', t_dat) AS DATE) AS sales_month, generation_cohort, customer_id,
           CAST(CAST(price AS DECIMAL(10, 6)) * 1000000 AS BIGINT) AS micros
    FROM valid_lines JOIN cohorts USING (customer_id) WHERE article_id IN (SELECT article_id FROM articles)
), reports AS (
    SELECT d.arrived AS published_on, sales_month, generation_cohort, count(DISTINCT customer_id) AS active_customers, CAST(sum(micros) AS BIGINT) AS rev
    FROM (SELECT DISTINCT arrived FROM facts) d JOIN facts f ON f.arrived <= d.arrived GROUP BY ALL
), lagged AS (
    SELECT *, lag(rev) OVER (PARTITION BY published_on, generation_cohort ORDER BY sales_month) AS prev FROM reports
), compared AS (
    SELECT *, lag({'a': active_customers, 'r': rev, 'p': prev}) OVER (PARTITION BY sales_month, generation_cohort ORDER BY published_on) AS published FROM lagged
)
SELECT published_on, sales_month, generation_cohort, active_customers, CAST(rev / 1000000::DECIMAL(7, 0) AS DECIMAL(20, 6)) AS revenue,
       CAST(prev / 1000000::DECIMAL(7, 0) AS DECIMAL(20, 6)) AS previous_revenue,
       CASE WHEN prev > 0 THEN CAST(sign(rev - prev) * ((abs(rev - prev)::HUGEINT * 20000 + prev) // (2 * prev)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2)) END AS growth_pct,
       CAST((rev - coalesce(published.r, 0)) / 1000000::DECIMAL(7, 0) AS DECIMAL(20, 6)) AS revenue_change
FROM compared
WHERE published IS NULL OR published IS DISTINCT FROM {'a': active_customers, 'r': rev, 'p': prev}
