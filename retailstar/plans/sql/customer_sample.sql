-- Whole customers ordered by md5('<seed>:<id>'), ties by id; the first floor(n * 0.05) are kept.
WITH ids AS (
    SELECT customer_id, count(*) AS lines
    FROM purchases
    WHERE t_dat >= DATE '2019-01-01' AND t_dat < DATE '2020-01-01' AND customer_id IS NOT NULL
    GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) AS rn, count(*) OVER () AS n
    FROM ids
)
SELECT customer_id, CAST(lines AS BIGINT) AS lines FROM ranked WHERE rn <= floor(n * CAST(0.05 AS DOUBLE))
