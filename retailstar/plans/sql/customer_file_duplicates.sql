WITH shopper_groups AS (
    SELECT customer_id, count(*) AS row_count FROM shoppers GROUP BY 1 HAVING count(*) > 1
), shopper_versions AS (
    SELECT customer_id, count(*) AS versions FROM (SELECT DISTINCT * FROM shoppers) GROUP BY 1
), update_groups AS (
    SELECT delivered_on, customer_id, count(*) AS row_count FROM shopper_updates GROUP BY 1, 2 HAVING count(*) > 1
), update_versions AS (
    SELECT delivered_on, customer_id, count(*) AS versions FROM (SELECT DISTINCT * FROM shopper_updates) GROUP BY 1, 2
)
SELECT 'shoppers' AS source, CAST(NULL AS DATE) AS delivered_on, g.customer_id,
       CAST(g.row_count AS BIGINT) AS row_count, CAST(v.versions AS BIGINT) AS versions
FROM shopper_groups g JOIN shopper_versions v ON v.customer_id IS NOT DISTINCT FROM g.customer_id
UNION ALL
SELECT 'shopper_updates', g.delivered_on, g.customer_id, CAST(g.row_count AS BIGINT), CAST(v.versions AS BIGINT)
FROM update_groups g JOIN update_versions v
  ON v.delivered_on IS NOT DISTINCT FROM g.delivered_on AND v.customer_id IS NOT DISTINCT FROM g.customer_id
