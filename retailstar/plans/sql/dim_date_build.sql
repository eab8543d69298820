SELECT DISTINCT CAST(year(t_dat) * 10000 + month(t_dat) * 100 + day(t_dat) AS INTEGER) AS date_sk,
       t_dat AS full_date, CAST(year(t_dat) AS INTEGER) AS year, CAST(month(t_dat) AS INTEGER) AS month,
       CAST(day(t_dat) AS INTEGER) AS day, CAST(quarter(t_dat) AS INTEGER) AS quarter,
       CASE WHEN month(t_dat) IN (3, 4, 5) THEN 'Primavera' WHEN month(t_dat) IN (6, 7, 8) THEN 'Verano'
            WHEN month(t_dat) IN (9, 10, 11) THEN 'Otoño' ELSE 'Invierno' END AS season
FROM purchases
WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price < 10000 AND sales_channel_id IS NOT NULL
