WITH lines AS (
    SELECT date_trunc('month', p.received_at)::DATE AS month, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
           p.sales_channel_id, a.product_type_name, date_diff('day', p.t_dat, p.received_at::DATE) AS delay_days
    FROM purchases p LEFT JOIN articles a USING (article_id)
), months AS (
    SELECT month, count(*) AS lines, lag(month) OVER (ORDER BY month) AS previous, lag(count(*)) OVER (ORDER BY month) AS previous_lines
    FROM lines GROUP BY month
), pairs AS (
    SELECT m.month AS received_month, m.lines, m.previous_lines, l.month = m.month AS own, l.* EXCLUDE (month)
    FROM months m JOIN lines l ON l.month IN (m.month, m.previous) WHERE m.previous IS NOT NULL
), steps AS (
    SELECT received_month, 'price' AS column_name, lines, previous_lines,
           sum(count(*) FILTER (own)) OVER up AS a, sum(count(*) FILTER (NOT own)) OVER up AS b
    FROM pairs GROUP BY received_month, lines, previous_lines, price
    WINDOW up AS (PARTITION BY received_month ORDER BY price NULLS FIRST)
    UNION ALL
    SELECT received_month, 'delay_days', lines, previous_lines,
           sum(count(*) FILTER (own)) OVER up, sum(count(*) FILTER (NOT own)) OVER up
    FROM pairs GROUP BY received_month, lines, previous_lines, delay_days
    WINDOW up AS (PARTITION BY received_month ORDER BY delay_days NULLS FIRST)
    UNION ALL
    SELECT received_month, 'sales_channel_id', lines, previous_lines, count(*) FILTER (own), count(*) FILTER (NOT own)
    FROM pairs GROUP BY received_month, lines, previous_lines, sales_channel_id
    UNION ALL
    SELECT received_month, 'product_type_name', lines, previous_lines, count(*) FILTER (own), count(*) FILTER (NOT own)
    FROM pairs GROUP BY received_month, lines, previous_lines, product_type_name
), distances AS (
    SELECT received_month, column_name, lines, previous_lines, round(max(abs(a / lines - b / previous_lines)), 6) AS distance
    FROM steps GROUP BY received_month, column_name, lines, previous_lines
)
SELECT *, distance > 0.05 + 2 * sqrt(1 / lines + 1 / previous_lines) AS drifted FROM distances
