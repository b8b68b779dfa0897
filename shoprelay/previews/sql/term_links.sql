SELECT object_id, term_id, name, parent = 248 AS is_teacher, taxonomy = 'product_tag' AS is_tag
FROM term_relationships JOIN term_taxonomy USING (term_taxonomy_id) JOIN terms USING (term_id)
WHERE is_teacher OR is_tag
