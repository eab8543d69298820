-- Delivered purchase files parsed by header name; only lines that read cleanly are returned.
WITH lines AS (
    SELECT file_name, line_no, line,
           regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(file_name, '([^/]*)$', 1) AS base
    FROM landing_lines
), chosen AS (
    SELECT min(CASE WHEN contains(lower(base), 'transactions')
                     AND (ends_with(base, '.csv') OR ends_with(base, '.parquet'))
                     AND NOT contains(lower(base), 'sample_submission') THEN file_name END) AS file_name
    FROM lines GROUP BY folder
), split AS (
    SELECT l.file_name, l.line_no, t.text,
           regexp_full_match(t.text, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS well_formed,
           list_transform(regexp_extract_all(',' || t.text, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
                          lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM lines l JOIN chosen c ON c.file_name = l.file_name,
         LATERAL (SELECT regexp_replace(l.line, '\r$', '') AS text) t
), header AS (
    SELECT file_name, fields AS header FROM split WHERE line_no = 1
), body AS (
    SELECT s.*, h.header FROM split s LEFT JOIN header h USING (file_name)
    WHERE s.line_no > 1 AND s.text <> ''
), vals AS (
    SELECT file_name, line_no, well_formed, header, fields,
           CASE WHEN v_t IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE v_t END AS t_dat,
           CASE WHEN v_c IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE v_c END AS customer_id,
           CASE WHEN v_a IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE v_a END AS article_id,
           CASE WHEN v_p IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE v_p END AS price,
           CASE WHEN v_s IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE v_s END AS sales_channel_id
    FROM (
        SELECT b.*,
               b.fields[list_position(b.header, 't_dat')] AS v_t,
               b.fields[list_position(b.header, 'customer_id')] AS v_c,
               b.fields[list_position(b.header, 'article_id')] AS v_a,
               b.fields[list_position(b.header, 'price')] AS v_p,
               b.fields[list_position(b.header, 'sales_channel_id')] AS v_s
        FROM body b
    )
)
SELECT file_name, line_no,
       CAST(t_dat AS DATE) AS t_dat, customer_id, CAST(article_id AS BIGINT) AS article_id,
       CAST(price AS DOUBLE) AS price, CAST(sales_channel_id AS INTEGER) AS sales_channel_id
FROM vals
WHERE header IS NOT NULL
  AND list_position(header, 't_dat') IS NOT NULL AND list_position(header, 'customer_id') IS NOT NULL
  AND list_position(header, 'article_id') IS NOT NULL AND list_position(header, 'price') IS NOT NULL
  AND list_position(header, 'sales_channel_id') IS NOT NULL
  AND well_formed AND len(fields) = len(header)
  AND (t_dat IS NULL OR (regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t_dat AS DATE) IS NOT NULL))
  AND (article_id IS NULL OR (regexp_full_match(article_id, '[+-]?[0-9]+') AND TRY_CAST(article_id AS BIGINT) IS NOT NULL))
  AND (price IS NULL OR (regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(price AS DOUBLE) IS NOT NULL))
  AND (sales_channel_id IS NULL OR (regexp_full_match(sales_channel_id, '[+-]?[0-9]+') AND TRY_CAST(sales_channel_id AS INTEGER) IS NOT NULL))
