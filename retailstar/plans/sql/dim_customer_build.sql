WITH kept AS (
    SELECT s.customer_id, CASE WHEN isnan(s.age) THEN NULL ELSE s.age END AS age,
           s.club_member_status, s.fashion_news_frequency, s.postal_code
    FROM shoppers s
    WHERE s.customer_id IN (
        SELECT customer_id FROM purchases
        WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL)
), filled AS (
    SELECT k.*, coalesce(k.age, (SELECT median(age) FROM kept)) AS filled FROM kept k
)
SELECT customer_id AS customer_id_nk, CAST(round_even(filled, 0) AS INTEGER) AS age,
       CASE WHEN filled < 25 THEN 'Gen Z' WHEN filled <= 40 THEN 'Millennial' WHEN filled <= 59 THEN 'Gen X' ELSE 'Boomer' END AS generation_cohort,
       club_member_status, fashion_news_frequency, postal_code
FROM filled
