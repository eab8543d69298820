-- uses: standard_star
SELECT d.full_date, d.year, d.month, d.season, c.customer_id_nk, c.age, c.generation_cohort,
       a.article_id_nk, a.product_type_name, a.product_group_name, a.colour_group_name, a.department_name,
       f.sales_channel_id, f.price
FROM facts f
JOIN dim_date d USING (date_sk)
JOIN dim_customer c USING (customer_id_nk)
JOIN dim_article a USING (article_id_nk)
