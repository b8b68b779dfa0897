WITH flagged AS (
    SELECT id AS product_identifier,
        owner_id IN (SELECT id FROM pending_posts) AS via_parent,
        owner_id IN (
            SELECT object_id FROM term_links JOIN pending_terms t ON t.id = term_id
        ) AS via_term,
        teacher_id, tags
    FROM product_inheritance ANTI JOIN pending_posts USING (id)
)
SELECT * FROM flagged WHERE via_parent OR via_term
