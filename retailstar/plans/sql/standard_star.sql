-- The standard star: validated loads of 2019 and then 2020, every customer.
-- Lines with a date in either year pass when customer, price and channel are present and
-- the price lies in [0, 10000).  A line becomes a fact when its customer is in the
-- customer file and its article in the catalogue.  The customer row of the latest load
-- year wins; its age is filled with that year's median buyer age.
valid_lines AS (
    SELECT t_dat, customer_id, article_id, price, sales_channel_id, received_at,
           CAST(year(t_dat) AS INTEGER) AS load_year
    FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2021-01-01'
      AND customer_id IS NOT NULL AND price IS NOT NULL
      AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
),
year_buyers AS (
    SELECT b.load_year, s.customer_id,
           CASE WHEN isnan(s.age) THEN NULL ELSE s.age END AS age,
           s.club_member_status, s.fashion_news_frequency, s.postal_code
    FROM (SELECT DISTINCT load_year, customer_id FROM valid_lines) b
    JOIN shoppers s ON s.customer_id = b.customer_id
),
year_fill AS (
    SELECT load_year, median(age) AS fill FROM year_buyers GROUP BY load_year
),
year_customers AS (
    SELECT b.load_year, b.customer_id, coalesce(b.age, f.fill) AS filled,
           b.club_member_status, b.fashion_news_frequency, b.postal_code
    FROM year_buyers b JOIN year_fill f USING (load_year)
),
dim_customer AS (
    SELECT customer_id AS customer_id_nk,
           CAST(round_even(filled, 0) AS INTEGER) AS age,
           CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial'
                WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort,
           club_member_status, fashion_news_frequency, postal_code
    FROM year_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_year DESC) = 1
),
dim_article AS (
    SELECT CASE WHEN length(CAST(article_id AS VARCHAR)) < 10
                THEN lpad(CAST(article_id AS VARCHAR), 10, '0') ELSE CAST(article_id AS VARCHAR) END AS article_id_nk,
           product_type_name, product_group_name, colour_group_name, department_name, index_name
    FROM articles
    WHERE article_id IN (SELECT article_id FROM valid_lines)
),
dim_date AS (
    SELECT DISTINCT CAST(year(t_dat) * 10000 + month(t_dat) * 100 + day(t_dat) AS INTEGER) AS date_sk,
           t_dat AS full_date, CAST(year(t_dat) AS INTEGER) AS year, CAST(month(t_dat) AS INTEGER) AS month,
           CAST(day(t_dat) AS INTEGER) AS day, CAST(quarter(t_dat) AS INTEGER) AS quarter,
           CASE WHEN month(t_dat) IN (3, 4, 5) THEN 'Primavera' WHEN month(t_dat) IN (6, 7, 8) THEN 'Verano'
                WHEN month(t_dat) IN (9, 10, 11) THEN 'Otoño' ELSE 'Invierno' END AS season
    FROM valid_lines
),
facts AS (
    SELECT v.t_dat AS full_date,
           CAST(year(v.t_dat) * 10000 + month(v.t_dat) * 100 + day(v.t_dat) AS INTEGER) AS date_sk,
           CAST(year(v.t_dat) * 100 + month(v.t_dat) AS INTEGER) AS month_key,
           v.customer_id AS customer_id_nk,
           CASE WHEN length(CAST(v.article_id AS VARCHAR)) < 10
                THEN lpad(CAST(v.article_id AS VARCHAR), 10, '0') ELSE CAST(v.article_id AS VARCHAR) END AS article_id_nk,
           v.sales_channel_id,
           CAST(v.price AS DECIMAL(10, 6)) AS price,
           CAST(CAST(v.price AS DECIMAL(10, 6)) * 1000000 AS HUGEINT) AS micros
    FROM valid_lines v
    WHERE v.customer_id IN (SELECT customer_id FROM shoppers)
      AND v.article_id IN (SELECT article_id FROM articles)
)
