-- uses: standard_star
SELECT NULLIF(regexp_extract(upper(a.colour_group_name), '^[A-Z]+'), '') AS main_tone,
       CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue, CAST(count(*) AS BIGINT) AS sales_count
FROM facts f JOIN dim_article a USING (article_id_nk)
WHERE a.colour_group_name IS NOT NULL
GROUP BY 1
ORDER BY revenue DESC
