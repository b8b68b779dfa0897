-- Every stored text read as an amount, an id and a datetime.
WITH texts AS (
    SELECT meta_value AS text FROM postmeta
    UNION SELECT meta_value FROM woocommerce_order_itemmeta
    UNION SELECT member_since FROM crm_records
    UNION SELECT '0'
),
numbers AS (
    SELECT text,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(text) AS DOUBLE) END AS rough,
        CASE WHEN abs(rough) >= 1e15 THEN sign(rough) * 100000000000000000
            WHEN rough IS NOT NULL THEN TRY_CAST(trim(text) AS DECIMAL(32, 16)) * 100 END AS cents,
        CASE WHEN cents - floor(cents) = 0.5 THEN floor(cents) + abs(floor(cents) % 2)
            ELSE round(cents) END::HUGEINT AS whole_cents
    FROM texts
)
SELECT text,
    abs(whole_cents) > 9999999999999999 AS clamped,
    (if(clamped, sign(whole_cents) * 9999999999999999, whole_cents)::DECIMAL(20, 0) * 0.01)
        ::DECIMAL(16, 2) AS amount,
    CASE WHEN regexp_full_match(text, ' *[0-9]+ *') THEN TRY_CAST(trim(text) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND text >= '0001'
        THEN try_strptime(text, '%Y-%m-%d %H:%M:%S') END AS datetime
FROM numbers
