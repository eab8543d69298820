-- uses: standard_star
SELECT regexp_replace(a.department_name, '[^a-zA-Z0-9\s]', '', 'g') AS clean_department,
       CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(count(DISTINCT f.article_id_nk) AS BIGINT) AS articles_sold
FROM facts f JOIN dim_article a USING (article_id_nk)
GROUP BY 1
ORDER BY revenue DESC
