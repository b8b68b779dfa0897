SELECT order_number, order_total_value AS order_total, count(order_item_id) AS n_lines,
    coalesce(sum(total), 0)::DECIMAL(26, 2) AS lines_total,
    (order_total_value - lines_total)::DECIMAL(26, 2) AS difference
FROM rebuild_orders LEFT JOIN order_lines ON order_id = order_number AND NOT is_refund
GROUP BY order_number, order_total_value
HAVING difference IS DISTINCT FROM 0
