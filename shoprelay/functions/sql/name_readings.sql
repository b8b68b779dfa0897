-- Every full name split at its first run of white space, of any Unicode kind.
WITH names AS (
    SELECT name FROM terms UNION SELECT first_name || ' ' || last_name FROM wc_customer_lookup
),
stripped AS (
    SELECT name, '[\s\v\x{85}\p{Z}]+' AS space,
        regexp_replace(name, '^' || space || '|' || space || '$', '', 'g') AS words
    FROM names
)
SELECT name,
    nullif(regexp_extract(words, '(?s)^(.+?)' || space || '(.+)$', 1), '') AS first_name,
    nullif(regexp_extract(words, '(?s)^(.+?)' || space || '(.+)$', 2), '') AS last_name
FROM stripped
