SELECT DISTINCT object_id, term_taxonomy_id
FROM term_relationships JOIN facet_labels ON code = term_taxonomy_id AND site = 'production'
