WITH files AS (
    SELECT DISTINCT file_name,
           regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(file_name, '([^/]*)$', 1) AS base
    FROM landing_lines
)
SELECT folder,
       min(CASE WHEN contains(lower(base), 'transactions')
                 AND (ends_with(base, '.csv') OR ends_with(base, '.parquet'))
                 AND NOT contains(lower(base), 'sample_submission') THEN file_name END) AS chosen
FROM files
GROUP BY folder
ORDER BY folder
