-- uses: standard_star
SELECT upper(trim(a.product_group_name)) AS product_group,
       array_to_string(list_transform(regexp_extract_all(trim(a.product_type_name), '([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{Nd}]') THEN upper(r[1:1]) || lower(r[2:]) ELSE r END), '') AS product_type,
       CAST(CAST((sum(f.micros) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * CAST(0.0000000001 AS DECIMAL(11, 10)) AS DECIMAL(14, 10)) AS avg_price,
       CAST(sum(f.price) AS DECIMAL(20, 6)) AS revenue,
       CAST(count(*) AS BIGINT) AS sales_count
FROM facts f JOIN dim_article a USING (article_id_nk)
WHERE a.product_group_name IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 50
ORDER BY revenue DESC
