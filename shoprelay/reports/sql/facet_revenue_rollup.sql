WITH sales AS (
    SELECT coalesce(f.year, '(none)') AS y, coalesce(trimester, '(none)') AS t,
        coalesce(category, '(none)') AS c, order_id, quantity, total
    FROM order_lines LEFT JOIN facets_by_site f ON object_id = named_product AND site = 'production'
    WHERE NOT is_refund AND post_type = 'shop_order' AND post_status = 'wc-completed'
)
SELECT coalesce(y, '(all)') AS year, coalesce(t, '(all)') AS trimester,
    coalesce(c, '(all)') AS category,
    count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    coalesce(sum(quantity), 0)::DECIMAL(26, 2) AS quantity,
    coalesce(sum(total), 0)::DECIMAL(26, 2) AS sales_value
FROM sales GROUP BY ROLLUP (y, t, c) HAVING count(*) > 0
