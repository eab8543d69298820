-- Candidate tables of the strict 2019 load (no quarantine, every customer), checked by rule.
WITH batch AS (
    SELECT * FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL
), kept AS (
    SELECT s.customer_id, CASE WHEN isnan(s.age) THEN NULL ELSE s.age END AS age,
           s.club_member_status, s.fashion_news_frequency, s.postal_code
    FROM shoppers s WHERE s.customer_id IN (SELECT customer_id FROM batch)
), dc AS (
    SELECT customer_id AS customer_id_nk, coalesce(age, (SELECT median(age) FROM kept)) AS filled,
           club_member_status, fashion_news_frequency, postal_code
    FROM kept
), dc2 AS (
    SELECT *, CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial'
                   WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort
    FROM dc
), da AS (
    SELECT CASE WHEN length(CAST(article_id AS VARCHAR)) < 10 THEN lpad(CAST(article_id AS VARCHAR), 10, '0') ELSE CAST(article_id AS VARCHAR) END AS article_id_nk, product_type_name, product_group_name, colour_group_name, department_name, index_name
    FROM articles WHERE article_id IN (SELECT article_id FROM batch)
), dd AS (
    SELECT DISTINCT t_dat AS full_date,
           CASE WHEN month(t_dat) IN (3, 4, 5) THEN 'Primavera' WHEN month(t_dat) IN (6, 7, 8) THEN 'Verano'
                WHEN month(t_dat) IN (9, 10, 11) THEN 'Otoño' ELSE 'Invierno' END AS season
    FROM batch
), dch AS (
    SELECT DISTINCT sales_channel_id FROM batch
), fs AS (
    SELECT CAST(price AS DECIMAL(38, 6)) AS price FROM batch
    WHERE customer_id IN (SELECT customer_id_nk FROM dc)
      AND article_id IN (SELECT article_id FROM articles)
      AND sales_channel_id IS NOT NULL
), rules AS (
    SELECT 'dim_customer' AS table_name, 'customer_id_nk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id_nk IS NULL) AS violations FROM dc2
    UNION ALL SELECT 'dim_customer', 'customer_id_nk', 'max_length', count(*) FILTER (WHERE length(customer_id_nk) > 255) FROM dc2
    UNION ALL SELECT 'dim_customer', 'generation_cohort', 'max_length', count(*) FILTER (WHERE length(generation_cohort) > 50) FROM dc2
    UNION ALL SELECT 'dim_customer', 'club_member_status', 'max_length', count(*) FILTER (WHERE length(club_member_status) > 50) FROM dc2
    UNION ALL SELECT 'dim_customer', 'fashion_news_frequency', 'max_length', count(*) FILTER (WHERE length(fashion_news_frequency) > 50) FROM dc2
    UNION ALL SELECT 'dim_customer', 'postal_code', 'max_length', count(*) FILTER (WHERE length(postal_code) > 255) FROM dc2
    UNION ALL SELECT 'dim_article', 'article_id_nk', 'not_null', count(*) FILTER (WHERE article_id_nk IS NULL) FROM da
    UNION ALL SELECT 'dim_article', 'article_id_nk', 'max_length', count(*) FILTER (WHERE length(article_id_nk) > 20) FROM da
    UNION ALL SELECT 'dim_article', 'product_type_name', 'max_length', count(*) FILTER (WHERE length(product_type_name) > 100) FROM da
    UNION ALL SELECT 'dim_article', 'product_group_name', 'max_length', count(*) FILTER (WHERE length(product_group_name) > 100) FROM da
    UNION ALL SELECT 'dim_article', 'colour_group_name', 'max_length', count(*) FILTER (WHERE length(colour_group_name) > 100) FROM da
    UNION ALL SELECT 'dim_article', 'department_name', 'max_length', count(*) FILTER (WHERE length(department_name) > 100) FROM da
    UNION ALL SELECT 'dim_article', 'index_name', 'max_length', count(*) FILTER (WHERE length(index_name) > 100) FROM da
    UNION ALL SELECT 'dim_date', 'date_sk', 'not_null', 0
    UNION ALL SELECT 'dim_date', 'full_date', 'not_null', count(*) FILTER (WHERE full_date IS NULL) FROM dd
    UNION ALL SELECT 'dim_date', 'year', 'not_null', 0
    UNION ALL SELECT 'dim_date', 'month', 'not_null', 0
    UNION ALL SELECT 'dim_date', 'day', 'not_null', 0
    UNION ALL SELECT 'dim_date', 'quarter', 'not_null', 0
    UNION ALL SELECT 'dim_date', 'season', 'max_length', count(*) FILTER (WHERE length(season) > 20) FROM dd
    UNION ALL SELECT 'dim_channel', 'sales_channel_id', 'not_null', count(*) FILTER (WHERE sales_channel_id IS NULL) FROM dch
    UNION ALL SELECT 'fact_sales', 'price', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM fs
    UNION ALL SELECT 'fact_sales', 'price', 'range', count(*) FILTER (WHERE abs(price) >= 10000) FROM fs
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
ORDER BY table_name, column_name, rule
