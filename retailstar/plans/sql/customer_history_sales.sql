-- Versions from the changes between consecutive deliveries, facts joined by their date.
WITH valid_lines AS (
    SELECT * FROM purchases
    WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
), year_buyers AS (
    SELECT b.load_year, s.customer_id, CASE WHEN isnan(s.age) THEN NULL ELSE s.age END AS age, s.club_member_status, s.fashion_news_frequency, s.postal_code
    FROM (SELECT DISTINCT year(t_dat) AS load_year, customer_id FROM valid_lines) b JOIN shoppers s USING (customer_id)
), stored AS (
    SELECT customer_id, NULL::DATE AS since, coalesce(age, fill) AS filled, club_member_status, fashion_news_frequency, postal_code
    FROM year_buyers JOIN (SELECT load_year, median(age) AS fill FROM year_buyers GROUP BY 1) USING (load_year)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_year DESC) = 1
), delivered AS (
    SELECT delivered_on, customer_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, club_member_status, fashion_news_frequency, postal_code
    FROM (SELECT DISTINCT * FROM shopper_updates) QUALIFY count(*) OVER (PARTITION BY delivered_on, customer_id) = 1
), states AS (
    SELECT * FROM stored
    UNION ALL
    SELECT customer_id, delivered_on, coalesce(age, median(age) OVER (PARTITION BY delivered_on)), club_member_status, fashion_news_frequency, postal_code
    FROM delivered
), typed AS (
    SELECT customer_id, since, {'age': CAST(round_even(filled, 0) AS INTEGER),
           'cohort': CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial' WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END,
           'club': club_member_status, 'news': fashion_news_frequency, 'postal': postal_code} AS held
    FROM states
), changes AS (
    SELECT *, held IS DISTINCT FROM lag(held) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS changed FROM typed
), versions AS (
    SELECT customer_id, since, held, CAST(row_number() OVER w AS INTEGER) AS version, lead(since) OVER w AS until
    FROM changes WHERE changed WINDOW w AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)
), facts AS (
    SELECT customer_id, t_dat, CAST(price AS DECIMAL(10, 6)) AS price FROM valid_lines
    WHERE article_id IN (SELECT article_id FROM articles) AND customer_id IN (SELECT customer_id FROM shoppers)
)
SELECT v.customer_id AS customer_id_nk, v.version, v.since AS valid_from, v.until AS valid_to, held.age AS age, held.cohort AS generation_cohort,
       held.club AS club_member_status, held.news AS fashion_news_frequency, held.postal AS postal_code,
       count(f.price) AS lines, CAST(coalesce(sum(f.price), 0) AS DECIMAL(20, 6)) AS revenue
FROM versions v LEFT JOIN facts f ON f.customer_id = v.customer_id AND (v.since IS NULL OR f.t_dat >= v.since) AND (v.until IS NULL OR f.t_dat < v.until)
GROUP BY ALL
