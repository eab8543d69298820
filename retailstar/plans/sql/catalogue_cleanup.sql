-- uses: standard_star
SELECT a.article_id_nk, a.colour_group_name, a.department_name,
       NULLIF(regexp_extract(upper(a.colour_group_name), '^[A-Z]+'), '') AS main_tone,
       regexp_replace(a.department_name, '[^a-zA-Z0-9\s]', '', 'g') AS clean_department
FROM dim_article a
WHERE a.colour_group_name IS NOT NULL
ORDER BY a.article_id_nk
