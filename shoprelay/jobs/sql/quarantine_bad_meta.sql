WITH formats(meta_table, meta_key, kind) AS (
    VALUES ('postmeta', '_order_total', 'amount'), ('postmeta', '_customer_user', 'id'),
        ('postmeta', '_start_date', 'datetime'), ('postmeta', '_end_date', 'datetime'),
        ('woocommerce_order_itemmeta', '_qty', 'amount'),
        ('woocommerce_order_itemmeta', '_line_subtotal', 'amount'),
        ('woocommerce_order_itemmeta', '_line_total', 'amount'),
        ('woocommerce_order_itemmeta', '_product_id', 'id'),
        ('woocommerce_order_itemmeta', '_variation_id', 'id'),
        ('woocommerce_order_itemmeta', '_refunded_item_id', 'id')
),
judged AS (
    SELECT meta_table, meta_id, owner_id, meta_key, meta_value,
        CASE WHEN meta_key = '_end_date' AND coalesce(meta_value, '') = '' THEN NULL
            WHEN meta_key = '_refunded_item_id' AND meta_value IS NULL THEN NULL
            WHEN coalesce(trim(meta_value, ' '), '') = '' THEN 'blank'
            WHEN kind = 'amount' AND amount IS NULL THEN 'unreadable'
            WHEN kind = 'id' AND id IS NULL THEN 'unreadable'
            WHEN kind = 'datetime' AND datetime IS NULL THEN 'unreadable'
            WHEN kind = 'amount' AND clamped THEN 'out_of_range' END AS reason
    FROM meta_rows
    JOIN formats USING (meta_table, meta_key)
    LEFT JOIN text_readings ON text = meta_value
)
SELECT * FROM judged WHERE reason IS NOT NULL
