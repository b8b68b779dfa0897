WITH RECURSIVE walks(term_id, reached, visited) AS (
    SELECT DISTINCT term_id, term_id, [term_id] FROM term_taxonomy
    UNION
    SELECT w.term_id, child.term_id, list_append(visited, child.term_id)
    FROM walks w JOIN term_taxonomy child ON child.parent = w.reached AND child.parent != 0
    WHERE NOT list_contains(visited, child.term_id)
),
subtrees AS (SELECT term_id, reached, min(len(visited)) - 1 AS steps FROM walks GROUP BY ALL),
linked AS (
    SELECT term_id AS reached, id
    FROM catalogue_posts
    JOIN term_relationships ON object_id = id
    JOIN term_taxonomy USING (term_taxonomy_id)
)
SELECT term_id, count(DISTINCT reached) - 1 AS n_descendants, max(steps) AS height,
    count(DISTINCT id) FILTER (steps = 0) AS direct_products,
    count(DISTINCT id) AS subtree_products
FROM subtrees LEFT JOIN linked USING (reached)
GROUP BY term_id
